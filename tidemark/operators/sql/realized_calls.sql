-- needs: fct_prices_daily
WITH calls AS (
  SELECT symbol, date, p_up, pred_label FROM ml_predictions_daily
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY inserted_at DESC) = 1
), outcomes AS (
  SELECT symbol, date, close, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close FROM fct_prices_daily
)
SELECT c.symbol, c.date, c.p_up, c.pred_label, CASE WHEN o.next_close > o.close THEN 1 ELSE 0 END AS up
FROM calls c JOIN outcomes o ON c.symbol = o.symbol AND c.date = o.date
WHERE c.pred_label IS NOT NULL AND o.close IS NOT NULL AND o.next_close IS NOT NULL
