-- needs: stg_prices, features_daily
SELECT 'stg_prices' AS relation, symbol, trade_time AS key_time, CAST(count(*) AS BIGINT) AS n_rows
FROM stg_prices GROUP BY symbol, trade_time HAVING count(*) > 1
UNION ALL
SELECT 'features_daily', symbol, CAST(date AS TIMESTAMP), count(*)
FROM features_daily GROUP BY symbol, date HAVING count(*) > 1
