-- needs: news_daily_counts
SELECT symbol, date, articles_1d,
       CAST(sum(articles_1d) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS articles_3d
FROM news_daily_counts
