-- needs: realized_calls
SELECT symbol, CAST(count(*) AS BIGINT) AS n_scored,
       CAST(count(*) FILTER (WHERE pred_label = up) AS BIGINT) AS n_hits,
       count(*) FILTER (WHERE pred_label = up) / count(*) AS hit_rate
FROM realized_calls GROUP BY symbol
