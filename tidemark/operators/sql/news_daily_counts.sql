-- needs: news_articles
SELECT symbol, CAST(published_at AS DATE) AS date,
       CAST(count(DISTINCT CASE WHEN article_id IS NOT NULL THEN 'id:' || CAST(article_id AS VARCHAR)
                                ELSE 'payload:' || raw_payload END) AS BIGINT) AS articles_1d
FROM news_articles
WHERE published_at IS NOT NULL
GROUP BY 1, 2
