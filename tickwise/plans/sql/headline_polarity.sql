-- Every headline scored against the lexicon with intensifiers and negators.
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
lex AS (
    SELECT map(list(word), list(kind)) AS kinds, map(list(word), list(value)) AS vals FROM sentiment_lexicon
),
tok AS (
    SELECT news.*, item.title AS title, regexp_extract_all(lower(item.title), '\p{L}+') AS toks FROM news
),
scored AS (
    SELECT tok.*,
           list_filter(list_transform(toks, lambda t, i:
               CASE WHEN kinds[t] = 'polarity' THEN greatest(-1.0, least(1.0,
                   vals[t]
                   * (CASE WHEN i > 1 AND kinds[toks[i - 1]] = 'intensifier' THEN vals[toks[i - 1]] ELSE 1.0 END)
                   * (CASE WHEN i > 1 AND kinds[toks[i - 1]] = 'negator' THEN vals[toks[i - 1]]
                           WHEN i > 2 AND kinds[toks[i - 1]] = 'intensifier' AND kinds[toks[i - 2]] = 'negator'
                                THEN vals[toks[i - 2]]
                           ELSE 1.0 END))) END), lambda s: s IS NOT NULL) AS parts
    FROM tok, lex
),
pol AS (
    SELECT scored.*, CASE WHEN title IS NULL THEN NULL WHEN len(parts) = 0 THEN 0.0
                          ELSE list_sum(parts) / len(parts) END AS polarity
    FROM scored
),
feed_scores AS (
    SELECT f.fetch_id, f.ticker, f.fetched_at,
           CAST(count(p.polarity) AS INTEGER) AS n_scored, avg(p.polarity) AS score
    FROM news_feeds f
    LEFT JOIN pol p ON p.fetch_id = f.fetch_id AND p.pos <= 5 AND p.title IS NOT NULL AND p.title <> ''
    GROUP BY f.fetch_id, f.ticker, f.fetched_at
)
SELECT fetch_id, pos, ticker, title, polarity FROM pol
