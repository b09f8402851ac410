SELECT * FROM raw_news
WHERE published_at IS NOT NULL
  AND CAST(published_at AS DATE) BETWEEN DATE '2024-12-31' - INTERVAL 30 DAY AND DATE '2024-12-31'
