-- needs: training_window
SELECT symbol, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(label) AS BIGINT) AS n_up
FROM training_window
GROUP BY symbol
HAVING count(*) >= 12 AND sum(label) > 0 AND sum(label) < count(*)
