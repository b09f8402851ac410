-- needs: current_bars
WITH usable AS (
  SELECT DISTINCT symbol, ts, load_ts, close FROM raw_prices WHERE isfinite(close) AND close <> 0
), daily AS (
  SELECT * FROM current_bars QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ts DESC) = 1
), bars AS (
  SELECT symbol, date, ts, close, lag(ts) OVER w AS earlier_ts, lag(close) OVER w AS earlier_close
  FROM daily WHERE isfinite(close) AND close <> 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
), within AS (
  SELECT b.symbol, b.ts, arg_max(l.close / e.close, l.load_ts) AS ratio
  FROM bars b JOIN usable l ON l.symbol = b.symbol AND l.ts = b.ts
              JOIN usable e ON e.symbol = b.symbol AND e.ts = b.earlier_ts AND e.load_ts = l.load_ts
  GROUP BY ALL
), ratios AS (
  SELECT b.symbol, b.date, b.close, coalesce(i.ratio, b.close / b.earlier_close) AS ratio FROM bars b LEFT JOIN within i USING (symbol, ts)
), adjusted AS (
  SELECT symbol, date, close, arg_max(close, date) OVER (PARTITION BY symbol)
         / coalesce(product(ratio) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adj_close
  FROM ratios
), returns AS (
  SELECT *, adj_close / lag(adj_close) OVER w - 1 AS r1, adj_close / lag(adj_close, 5) OVER w - 1 AS r5
  FROM adjusted WINDOW w AS (PARTITION BY symbol ORDER BY date)
), rounded AS (
  SELECT symbol, date, close, adj_close, CASE WHEN abs(r1) < 1e-12 THEN 0 ELSE r1 END AS ret_d1, CASE WHEN abs(r5) < 1e-12 THEN 0 ELSE r5 END AS ret_5d FROM returns
)
SELECT *, avg(abs(ret_d1)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20d FROM rounded
