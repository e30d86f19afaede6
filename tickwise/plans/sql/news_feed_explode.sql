-- One row per news item of every payload that parses as a JSON array, in array order.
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
SELECT fetch_id, pos, ticker, fetched_at, item.uuid AS uuid, item.title AS title, item.link AS link,
       item.publisher AS publisher, to_timestamp(item.providerPublishTime) AS published_at
FROM news
