WITH versions AS (
  SELECT model_version, row_number() OVER (ORDER BY min(inserted_at) DESC, model_version DESC) AS age
  FROM ml_predictions_daily WHERE model_version IS NOT NULL GROUP BY model_version
), last_runs AS (
  SELECT symbol, p_up, age FROM ml_predictions_daily JOIN versions USING (model_version)
  QUALIFY row_number() OVER (PARTITION BY symbol, date, model_version ORDER BY inserted_at DESC) = 1
)
SELECT symbol,
       (SELECT model_version FROM versions WHERE age = 2) AS previous_version,
       (SELECT model_version FROM versions WHERE age = 1) AS latest_version,
       count(*) FILTER (age = 2) AS n_previous, count(*) FILTER (age = 1) AS n_latest,
       avg(p_up) FILTER (age = 2) AS previous_mean, avg(p_up) FILTER (age = 1) AS latest_mean,
       latest_mean - previous_mean AS drift
FROM last_runs WHERE age <= 2 AND p_up IS NOT NULL AND NOT isnan(p_up)
GROUP BY symbol
