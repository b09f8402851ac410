-- needs: features_daily
SELECT symbol, date,
       CASE WHEN ret_d1 IS NULL OR isnan(ret_d1) THEN 0.0 ELSE ret_d1 END AS ret_d1,
       CASE WHEN ret_5d IS NULL OR isnan(ret_5d) THEN 0.0 ELSE ret_5d END AS ret_5d,
       CASE WHEN vol_20d IS NULL OR isnan(vol_20d) THEN 0.0 ELSE vol_20d END AS vol_20d,
       CAST(articles_1d AS DOUBLE) AS articles_1d,
       CAST(articles_3d AS DOUBLE) AS articles_3d,
       CASE WHEN surprise_pct IS NULL OR isnan(surprise_pct) THEN 0.0 ELSE surprise_pct END AS surprise_pct,
       label_up_next_day AS label
FROM features_daily
WHERE date >= (SELECT max(date) FROM features_daily) - INTERVAL 730 DAY
