-- needs: fct_prices_daily
WITH bars AS (
  SELECT symbol, date, regexp_extract(symbol, '\.[^.]*$') AS exchange FROM fct_prices_daily
), listings AS (
  SELECT symbol, exchange, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ALL
), listed AS (
  SELECT d.exchange, d.date, l.symbol FROM (SELECT DISTINCT exchange, date FROM bars) d
  JOIN listings l ON l.exchange = d.exchange AND d.date BETWEEN l.first_date AND l.last_date
), days AS (
  SELECT l.exchange, l.date, l.symbol, b.symbol IS NULL AS missing,
         2 * count(b.symbol) OVER (PARTITION BY l.exchange, l.date) >= count(*) OVER (PARTITION BY l.exchange, l.date) AS trades
  FROM listed l LEFT JOIN bars b USING (symbol, date)
), runs AS (
  SELECT symbol, date, missing, count(*) FILTER (WHERE NOT missing) OVER (PARTITION BY symbol ORDER BY date) AS run FROM days WHERE trades
)
SELECT symbol, min(date) AS from_date, max(date) AS to_date, count(*)::INTEGER AS n_missing FROM runs WHERE missing GROUP BY symbol, run
