SELECT CAST(row_number() OVER (ORDER BY trained_at DESC NULLS LAST, symbol ASC NULLS LAST, auc DESC NULLS LAST, accuracy DESC NULLS LAST) AS INTEGER) AS pos,
       trained_at, symbol, auc, accuracy, n_rows, model_version
FROM ml_model_metrics
QUALIFY pos <= 300
