-- needs: stg_prices, stg_news, stg_earnings, fct_prices_daily, fct_news_daily, fct_earnings, features_daily
SELECT 'stg_prices' AS relation, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM stg_prices
UNION ALL SELECT 'stg_prices', 'trade_time', count(*) FILTER (WHERE trade_time IS NULL) FROM stg_prices
UNION ALL SELECT 'stg_news', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM stg_news
UNION ALL SELECT 'stg_news', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM stg_news
UNION ALL SELECT 'stg_earnings', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM stg_earnings
UNION ALL SELECT 'stg_earnings', 'report_date', count(*) FILTER (WHERE report_date IS NULL) FROM stg_earnings
UNION ALL SELECT 'fct_prices_daily', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM fct_prices_daily
UNION ALL SELECT 'fct_prices_daily', 'date', count(*) FILTER (WHERE date IS NULL) FROM fct_prices_daily
UNION ALL SELECT 'fct_news_daily', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM fct_news_daily
UNION ALL SELECT 'fct_news_daily', 'date', count(*) FILTER (WHERE date IS NULL) FROM fct_news_daily
UNION ALL SELECT 'fct_earnings', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM fct_earnings
UNION ALL SELECT 'fct_earnings', 'date', count(*) FILTER (WHERE date IS NULL) FROM fct_earnings
UNION ALL SELECT 'features_daily', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM features_daily
UNION ALL SELECT 'features_daily', 'date', count(*) FILTER (WHERE date IS NULL) FROM features_daily
