-- The first three items of every feed, no sorting and no title filter.
WITH feeds AS (
    SELECT fetch_id, ticker, fetched_at,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                THEN from_json(payload, '[{"uuid": "VARCHAR", "title": "VARCHAR", "publisher": "VARCHAR", "link": "VARCHAR", "providerPublishTime": "BIGINT"}]')
           END AS items
    FROM news_feeds
),
news AS (
    SELECT fetch_id, ticker, fetched_at, unnest(items) AS item, CAST(unnest(range(1, len(items) + 1)) AS INTEGER) AS pos
    FROM feeds WHERE items IS NOT NULL
)
SELECT fetch_id, ticker, pos, item.title AS title, item.link AS link FROM news WHERE pos <= 3
