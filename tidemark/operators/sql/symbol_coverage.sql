-- needs: fct_prices_daily, fct_news_daily, fct_earnings, features_daily
WITH b AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars FROM fct_prices_daily GROUP BY 1),
n AS (SELECT symbol, sum(articles_1d) AS n_articles FROM fct_news_daily GROUP BY 1),
r AS (SELECT symbol, count(*) AS n_reports FROM fct_earnings GROUP BY 1),
s AS (SELECT symbol, count(*) AS n_surprises FROM features_daily WHERE surprise_pct IS NOT NULL GROUP BY 1)
SELECT b.symbol, b.first_date, b.last_date, CAST(b.n_bars AS BIGINT) AS n_bars,
       CAST(coalesce(n.n_articles, 0) AS BIGINT) AS n_articles,
       CAST(coalesce(r.n_reports, 0) AS BIGINT) AS n_reports,
       CAST(coalesce(s.n_surprises, 0) AS BIGINT) AS n_surprises,
       b.last_date = (SELECT max(date) FROM fct_prices_daily) AS on_latest_date
FROM b LEFT JOIN n USING (symbol) LEFT JOIN r USING (symbol) LEFT JOIN s USING (symbol)
