SELECT date, symbol, p_up, pred_label, model_version
FROM ml_predictions_daily
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, inserted_at DESC) = 1
