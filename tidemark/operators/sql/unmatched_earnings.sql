-- needs: fct_earnings, fct_prices_daily
SELECT e.symbol, e.date, e.surprise_pct, CAST(isodow(e.date) AS INTEGER) AS weekday
FROM fct_earnings e
WHERE NOT EXISTS (SELECT 1 FROM fct_prices_daily p WHERE p.symbol = e.symbol AND p.date = e.date)
