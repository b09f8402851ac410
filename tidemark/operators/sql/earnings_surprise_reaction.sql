-- needs: fct_prices_daily, features_daily
WITH p AS (SELECT symbol, date, lead(ret_d1) OVER (PARTITION BY symbol ORDER BY date) AS next_ret_d1 FROM fct_prices_daily)
SELECT f.symbol, f.date, f.surprise_pct, f.ret_d1, p.next_ret_d1
FROM features_daily f JOIN p ON f.symbol = p.symbol AND f.date = p.date
WHERE f.surprise_pct IS NOT NULL
