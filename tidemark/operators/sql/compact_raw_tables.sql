-- needs: news_articles
WITH prices AS (
  SELECT load_ts, symbol IS NULL OR ts IS NULL OR row_number() OVER (PARTITION BY symbol, ts ORDER BY load_ts DESC) = 1 AS kept FROM raw_prices
), earnings AS (
  SELECT load_ts, symbol IS NULL OR report_date IS NULL OR row_number() OVER (PARTITION BY symbol, report_date ORDER BY load_ts DESC) = 1 AS kept FROM raw_earnings
), news AS (
  SELECT load_ts, published_at IS NULL OR row_number() OVER (
    PARTITION BY symbol, CAST(published_at AS DATE), coalesce(CAST(article_id AS VARCHAR), raw_payload) ORDER BY load_ts) = 1 AS kept FROM news_articles
  UNION ALL SELECT load_ts, true FROM raw_news WHERE symbol IS NULL
), found AS (
  SELECT 'raw_prices' AS table_name, * FROM prices UNION ALL SELECT 'raw_earnings', * FROM earnings UNION ALL SELECT 'raw_news', * FROM news
)
SELECT table_name, CAST(load_ts AS DATE) AS load_date, count(*) AS n_rows, count(*) FILTER (WHERE kept) AS n_kept FROM found GROUP BY ALL
