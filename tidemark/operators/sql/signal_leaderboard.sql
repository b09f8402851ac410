-- needs: quality_filter
WITH r AS (
  SELECT *, round_even(p_up * 100 * 100, 0) / 100 AS p_up_pct,
         CASE WHEN p_up IS NULL OR isnan(p_up) THEN NULL
              WHEN p_up >= 0.70 THEN 'STRONG' WHEN p_up >= 0.60 THEN 'MODERATE' ELSE 'WEAK' END AS band
  FROM quality_filter
)
SELECT CAST(rank() OVER (ORDER BY p_up_pct DESC NULLS LAST) AS INTEGER) AS rank_no,
       symbol, date, p_up_pct, pred_label, band, auc, accuracy, n_rows, model_version
FROM r
