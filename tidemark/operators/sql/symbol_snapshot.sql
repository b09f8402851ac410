-- needs: confidence_band
SELECT symbol, date, p_up, pred_label, auc, accuracy, model_version, band
FROM confidence_band
WHERE symbol = 'QVX'
ORDER BY auc DESC NULLS LAST, accuracy DESC NULLS LAST
LIMIT 1
