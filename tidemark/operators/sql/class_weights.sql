-- needs: training_window, eligible_symbols, time_split
WITH train AS (
  SELECT w.symbol, w.label FROM time_split s JOIN training_window w ON s.symbol = w.symbol AND s.date = w.date
  WHERE s.is_train
), totals AS (SELECT symbol, count(*) AS n_train FROM train GROUP BY symbol)
SELECT t.symbol, CAST(t.label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS n_label,
       max(o.n_train) / (2.0 * count(*)) AS weight
FROM train t JOIN totals o ON t.symbol = o.symbol
GROUP BY t.symbol, t.label
