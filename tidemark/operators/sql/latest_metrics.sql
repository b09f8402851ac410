SELECT trained_at, symbol, auc, accuracy, n_rows, model_version
FROM ml_model_metrics m
WHERE trained_at = (SELECT max(trained_at) FROM ml_model_metrics x WHERE x.symbol = m.symbol)
