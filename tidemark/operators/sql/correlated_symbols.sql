-- needs: fct_prices_daily
WITH returns AS (
  SELECT symbol, date, ret_d1 FROM fct_prices_daily WHERE isfinite(ret_d1) AND date > (SELECT max(date) FROM fct_prices_daily) - 365
), pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, round(corr(a.ret_d1, b.ret_d1), 12) AS correlation
  FROM returns a JOIN returns b ON a.date = b.date AND a.symbol <> b.symbol
  GROUP BY ALL HAVING count(*) >= 60 AND min(a.ret_d1) < max(a.ret_d1) AND min(b.ret_d1) < max(b.ret_d1)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer)::INTEGER AS rank_no, peer, n_days, correlation
FROM pairs QUALIFY rank_no <= 5
