-- Each article once per ticker, with when it was seen and how its latest showing reads.
WITH items AS (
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
),
latest AS (
    SELECT * FROM items WHERE uuid <> ''
    QUALIFY row_number() OVER (PARTITION BY ticker, uuid ORDER BY fetched_at DESC, fetch_id DESC, pos) = 1
),
seen AS (
    SELECT ticker, uuid, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at, count(DISTINCT fetch_id) AS n_feeds
    FROM items WHERE uuid <> '' GROUP BY ticker, uuid
)
SELECT s.ticker, s.uuid, title, link, publisher, published_at, first_seen_at, last_seen_at, n_feeds
FROM seen s JOIN latest l ON s.ticker IS NOT DISTINCT FROM l.ticker AND s.uuid = l.uuid
