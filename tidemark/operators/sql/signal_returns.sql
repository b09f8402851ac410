-- needs: fct_prices_daily
WITH calls AS (
  SELECT symbol, date, pred_label FROM ml_predictions_daily
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY inserted_at DESC) = 1
), later AS (
  SELECT symbol, date, lead(ret_d1) OVER (PARTITION BY symbol ORDER BY date) AS ret FROM fct_prices_daily
), daily AS (
  SELECT date, count(*) AS n_calls, count(*) FILTER (WHERE pred_label = 1) AS n_up,
         avg(ret) FILTER (WHERE pred_label = 1) AS up_return, avg(ret) AS all_return
  FROM calls JOIN later USING (symbol, date) WHERE pred_label IS NOT NULL AND ret IS NOT NULL GROUP BY date
)
SELECT *, product(1 + ifnull(up_return, 0)) OVER (ORDER BY date) AS growth FROM daily
