-- Per ticker, a bold heading and a Markdown bullet for each of the first three items of its current feed.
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
),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) AS k FROM feeds)
    WHERE k = 1 AND items IS NOT NULL
),
bullets AS (
    SELECT cur.ticker, cur.fetch_id,
           list_transform(items[1:3], lambda x: chr(10) || '• [' || coalesce(x.title, 'None') || '](' || coalesce(x.link, 'None') || ')') AS bs
    FROM cur
)
SELECT ticker, fetch_id, CAST(len(bs) AS INTEGER) AS n_items, '**' || ticker || '**' || array_to_string(bs, '') AS markdown
FROM bullets
