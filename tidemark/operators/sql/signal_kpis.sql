-- needs: predictions_with_qc
WITH q AS (
  SELECT *, (CASE WHEN auc IS NULL OR isnan(auc) THEN 0.0 ELSE auc END) >= 0.65 AS passing FROM predictions_with_qc
)
SELECT CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols,
       CAST(count(DISTINCT CASE WHEN passing THEN symbol END) AS BIGINT) AS n_passing,
       CASE WHEN count(*) FILTER (WHERE passing) > 0
            THEN 100.0 * count(*) FILTER (WHERE passing AND pred_label = 1) / count(*) FILTER (WHERE passing) END AS pct_up,
       avg(auc) FILTER (WHERE passing AND isfinite(auc)) AS mean_auc
FROM q
