-- needs: news_articles
SELECT 'raw_prices' AS table_name, symbol, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT ts) AS BIGINT) AS n_keys, CAST(count(*) - count(DISTINCT ts) AS BIGINT) AS extra_rows,
       CAST(count(DISTINCT load_ts) AS BIGINT) AS n_loads
FROM raw_prices WHERE symbol IS NOT NULL AND ts IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'raw_news', symbol, count(*), count(DISTINCT article_id), count(*) - count(DISTINCT article_id), count(DISTINCT load_ts)
FROM news_articles WHERE article_id IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'raw_earnings', symbol, count(*), count(DISTINCT report_date), count(*) - count(DISTINCT report_date), count(DISTINCT load_ts)
FROM raw_earnings WHERE symbol IS NOT NULL AND report_date IS NOT NULL GROUP BY symbol
