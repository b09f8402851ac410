-- needs: predictions_with_qc
SELECT *,
       CASE WHEN p_up IS NULL OR isnan(p_up) THEN NULL
            WHEN p_up >= 0.70 THEN 'STRONG' WHEN p_up >= 0.60 THEN 'MODERATE' ELSE 'WEAK' END AS band
FROM predictions_with_qc
