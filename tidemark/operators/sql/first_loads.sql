-- needs: news_articles
SELECT symbol, article_id, published_at, headline,
       min(load_ts) OVER (PARTITION BY symbol, article_id) AS first_load_ts
FROM news_articles
WHERE article_id IS NOT NULL AND published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, article_id
                           ORDER BY load_ts, headline IS NULL, published_at IS NULL, raw_payload) = 1
