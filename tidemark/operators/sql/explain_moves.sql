-- needs: fct_prices_daily, news_articles, fct_earnings
WITH spans AS (
  SELECT symbol, date, ret_d1, lag(date) OVER (PARTITION BY symbol ORDER BY date) + 1 AS since FROM fct_prices_daily
), news AS (
  SELECT s.symbol, s.date, count(DISTINCT coalesce(CAST(a.article_id AS VARCHAR), a.raw_payload)) AS n_articles,
         list_sort(list_distinct(list(a.headline) FILTER (WHERE a.headline IS NOT NULL))) AS headlines
  FROM spans s JOIN news_articles a ON a.symbol = s.symbol AND CAST(a.published_at AS DATE) BETWEEN s.since AND s.date
  WHERE abs(s.ret_d1) >= 0.05 GROUP BY ALL
), reports AS (
  SELECT s.symbol, s.date, max(e.date) AS report_date, arg_max_null(e.surprise_pct, e.date) AS surprise_pct
  FROM spans s JOIN fct_earnings e ON e.symbol = s.symbol AND e.date BETWEEN s.since AND s.date GROUP BY ALL
)
SELECT s.symbol, s.date, s.ret_d1, ifnull(n.n_articles, 0)::BIGINT AS n_articles, ifnull(n.headlines, []::VARCHAR[]) AS headlines,
       r.report_date, r.surprise_pct
FROM spans s LEFT JOIN news n USING (symbol, date) LEFT JOIN reports r USING (symbol, date)
WHERE abs(s.ret_d1) >= 0.05
