-- needs: current_bars, fct_prices_daily
WITH bars AS (
  SELECT b.symbol, b.date, b.ts, f.ret_d1, lag(b.ts) OVER (PARTITION BY b.symbol ORDER BY b.date) AS earlier_ts
  FROM (SELECT symbol, date, max(ts) AS ts FROM current_bars GROUP BY ALL) b JOIN fct_prices_daily f USING (symbol, date)
), closes AS (
  SELECT DISTINCT symbol, ts, load_ts, close FROM raw_prices WHERE close IS NOT NULL AND NOT isnan(close)
), spans AS (
  SELECT b.symbol, b.date, b.ret_d1, count(*) AS n_loads,
         least(b.ret_d1, min(l.close / e.close - 1)) AS min_ret, greatest(b.ret_d1, max(l.close / e.close - 1)) AS max_ret
  FROM bars b JOIN closes l ON l.symbol = b.symbol AND l.ts = b.ts
              JOIN closes e ON e.symbol = b.symbol AND e.ts = b.earlier_ts AND e.load_ts = l.load_ts
  WHERE b.ret_d1 IS NOT NULL AND e.close <> 0 GROUP BY b.symbol, b.date, b.ret_d1
)
SELECT * FROM spans WHERE max_ret - min_ret > 0.001
