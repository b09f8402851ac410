-- needs: predictions_with_qc
SELECT * FROM predictions_with_qc
WHERE (CASE WHEN auc IS NULL OR isnan(auc) THEN 0.0 ELSE auc END) >= 0.65
