-- needs: news_articles
WITH a AS (
  SELECT symbol, article_id, published_at, source, headline, url FROM news_articles
  WHERE article_id IS NOT NULL AND published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, article_id
                             ORDER BY load_ts, headline IS NULL, published_at IS NULL, raw_payload) = 1
)
SELECT published_at, symbol, article_id, source, headline, url FROM a
WHERE published_at >= CAST(DATE '2024-12-31' - INTERVAL 60 DAY AS TIMESTAMP)
ORDER BY published_at DESC, symbol ASC, article_id DESC
LIMIT 200
