-- needs: news_daily_counts
WITH t AS (
  SELECT symbol, sum(articles_1d) AS n_articles FROM news_daily_counts
  WHERE date BETWEEN DATE '2024-12-31' - INTERVAL 30 DAY AND DATE '2024-12-31' GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY n_articles DESC, symbol ASC) AS INTEGER) AS rank_no, symbol,
       CAST(n_articles AS BIGINT) AS n_articles
FROM t QUALIFY rank_no <= 10
