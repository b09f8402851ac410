-- needs: fct_prices_daily, fct_news_daily, fct_earnings
-- Each trading day with its label first; news and earnings of that very day are then looked up by key.
WITH days AS (
  SELECT *, ifnull(first_value(close) OVER following > close, false) AS rises
  FROM fct_prices_daily
  WINDOW following AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING)
)
SELECT date, symbol, close, ret_d1, ret_5d, vol_20d,
       ifnull((SELECT max(articles_1d) FROM fct_news_daily AS news WHERE (news.symbol, news.date) = (days.symbol, days.date)), 0)::BIGINT AS articles_1d,
       ifnull((SELECT max(articles_3d) FROM fct_news_daily AS news WHERE (news.symbol, news.date) = (days.symbol, days.date)), 0)::BIGINT AS articles_3d,
       (SELECT max(surprise_pct) FROM fct_earnings AS report WHERE (report.symbol, report.date) = (days.symbol, days.date)) AS surprise_pct,
       rises::INTEGER AS label_up_next_day
FROM days
