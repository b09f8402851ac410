SELECT date, symbol, p_up, round_even(p_up * 100 * 100, 0) / 100 AS p_up_pct, pred_label, model_version, inserted_at
FROM ml_predictions_daily
WHERE symbol = 'QVX' AND date >= DATE '2024-12-31' - INTERVAL 180 DAY
ORDER BY date, inserted_at
