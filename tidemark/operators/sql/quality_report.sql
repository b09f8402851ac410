-- needs: check_not_null, features_daily
WITH r AS (
  SELECT relation, 'not_null' AS "check", column_name AS columns, failures FROM check_not_null
  WHERE relation IN ('fct_prices_daily', 'fct_news_daily', 'fct_earnings', 'features_daily')
  UNION ALL
  SELECT 'features_daily', 'unique', 'symbol,date',
         CAST((SELECT count(*) FROM (SELECT 1 FROM features_daily GROUP BY symbol, date HAVING count(*) > 1)) AS BIGINT)
)
SELECT relation, "check", columns, failures, failures = 0 AS passed FROM r
