-- needs: latest_predictions, latest_metrics
SELECT p.date, p.symbol, p.p_up, p.pred_label, m.auc, m.accuracy, m.n_rows, p.model_version
FROM latest_predictions p LEFT JOIN latest_metrics m ON p.symbol = m.symbol
ORDER BY p.symbol
