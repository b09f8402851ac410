-- needs: realized_calls
WITH c AS (SELECT * FROM realized_calls WHERE p_up IS NOT NULL),
ranked AS (SELECT symbol, up, rank() OVER (PARTITION BY symbol ORDER BY p_up) AS r,
                  count(*) OVER (PARTITION BY symbol, p_up) AS ties FROM c),
agg AS (
  SELECT symbol, count(*) AS n, sum(up) AS n_pos, count(*) - sum(up) AS n_neg,
         sum(CASE WHEN up = 1 THEN r + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum
  FROM ranked GROUP BY symbol
)
SELECT symbol, CAST(n AS BIGINT) AS n_scored,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM agg
