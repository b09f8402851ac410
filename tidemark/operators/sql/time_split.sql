-- needs: training_window, eligible_symbols
WITH numbered AS (
  SELECT w.symbol, w.date, w.label, e.n_rows,
         row_number() OVER (PARTITION BY w.symbol ORDER BY w.date) AS row_no,
         greatest(1, (9 * e.n_rows) // 10) AS k
  FROM training_window w JOIN eligible_symbols e ON w.symbol = e.symbol
), prefix AS (
  SELECT *, sum(CASE WHEN row_no <= k THEN label END) OVER (PARTITION BY symbol) AS prefix_up FROM numbered
)
SELECT symbol, date, CAST(row_no AS INTEGER) AS row_no,
       (row_no <= k OR prefix_up = 0 OR prefix_up = k) AS is_train
FROM prefix
