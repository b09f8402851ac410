SELECT symbol, published_at, headline, raw_payload, load_ts,
       CASE WHEN json_type(raw_payload, '$.id') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(raw_payload, '$.id') AS BIGINT) END AS article_id,
       json_extract_string(raw_payload, '$.source') AS source,
       json_extract_string(raw_payload, '$.url') AS url
FROM raw_news
WHERE symbol IS NOT NULL
