-- needs: realized_calls
WITH b AS (
  SELECT *, CASE WHEN p_up IS NULL OR isnan(p_up) THEN NULL
                 WHEN p_up >= 0.70 THEN 'STRONG' WHEN p_up >= 0.60 THEN 'MODERATE' ELSE 'WEAK' END AS band
  FROM realized_calls
)
SELECT band, CAST(count(*) AS BIGINT) AS n_scored, CAST(count(*) FILTER (WHERE pred_label = up) AS BIGINT) AS n_hits,
       avg(up) AS up_rate, count(*) FILTER (WHERE pred_label = up) / count(*) AS hit_rate
FROM b WHERE band IS NOT NULL GROUP BY band
