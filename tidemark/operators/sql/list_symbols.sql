SELECT DISTINCT symbol FROM ml_predictions_daily ORDER BY symbol
