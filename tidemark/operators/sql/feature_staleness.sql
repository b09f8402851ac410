-- needs: fct_prices_daily, fct_news_daily, fct_earnings
WITH latest AS (SELECT max(date) AS day FROM fct_prices_daily),
seen AS (
  SELECT symbol, date, 'bar' AS kind FROM fct_prices_daily
  UNION ALL SELECT symbol, date, 'article' FROM fct_news_daily
  UNION ALL SELECT symbol, date, 'report' FROM fct_earnings
)
SELECT symbol, day AS date,
       CAST(day - max(date) FILTER (kind = 'bar') AS INTEGER) AS days_since_bar,
       CAST(day - max(date) FILTER (kind = 'article') AS INTEGER) AS days_since_article,
       CAST(day - max(date) FILTER (kind = 'report') AS INTEGER) AS days_since_report
FROM seen, latest WHERE date <= day
GROUP BY symbol, day HAVING count(*) FILTER (kind = 'bar') > 0
