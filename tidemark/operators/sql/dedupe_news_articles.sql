WITH a AS (
  SELECT *, CAST(json_extract(raw_payload, '$.id') AS BIGINT) AS article_id,
         json_extract_string(raw_payload, '$.source') AS source, json_extract_string(raw_payload, '$.url') AS url
  FROM raw_news WHERE json_type(raw_payload, '$.id') IN ('UBIGINT', 'BIGINT')
), agg AS (
  SELECT article_id, list_sort(list_distinct(list(symbol) FILTER (WHERE symbol IS NOT NULL))) AS symbols,
         CAST(count(*) AS BIGINT) AS n_rows, min(load_ts) AS first_load_ts
  FROM a GROUP BY article_id
), first AS (
  SELECT article_id, published_at, headline, source, url FROM a
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY load_ts, headline IS NULL, published_at IS NULL, raw_payload) = 1
)
SELECT f.article_id, f.published_at, f.headline, f.source, f.url, g.symbols, g.n_rows, g.first_load_ts
FROM first f JOIN agg g USING (article_id)
