-- needs: current_bars
WITH daily AS (
  SELECT * FROM current_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ts DESC) = 1
), ret AS (
  SELECT symbol, date, open, high, low, close, volume,
         CASE WHEN close IS NULL OR lag(close) OVER w IS NULL OR lag(close) OVER w = 0 THEN NULL
              ELSE close / lag(close) OVER w - 1 END AS ret_d1,
         CASE WHEN close IS NULL OR lag(close, 5) OVER w IS NULL OR lag(close, 5) OVER w = 0 THEN NULL
              ELSE close / lag(close, 5) OVER w - 1 END AS ret_5d
  FROM daily
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, open, high, low, close, volume, ret_d1, ret_5d,
       avg(abs(ret_d1)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20d
FROM ret
