WITH runs AS (
  SELECT symbol, trained_at, avg(auc) AS auc FROM ml_model_metrics WHERE trained_at IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC) AS rn FROM runs
)
SELECT symbol,
       max(trained_at) FILTER (WHERE rn = 1) AS latest_at,
       max(auc) FILTER (WHERE rn = 1) AS latest_auc,
       max(trained_at) FILTER (WHERE rn = 2) AS previous_at,
       max(auc) FILTER (WHERE rn = 2) AS previous_auc,
       max(auc) FILTER (WHERE rn = 1) - max(auc) FILTER (WHERE rn = 2) AS delta
FROM ranked GROUP BY symbol
