-- needs: features_daily
WITH touched AS (
  SELECT symbol FROM raw_prices WHERE load_ts > TIMESTAMP '2024-12-30 00:00:00' AND symbol IS NOT NULL
  UNION SELECT symbol FROM raw_news WHERE load_ts > TIMESTAMP '2024-12-30 00:00:00' AND symbol IS NOT NULL
  UNION SELECT symbol FROM raw_earnings WHERE load_ts > TIMESTAMP '2024-12-30 00:00:00' AND symbol IS NOT NULL
)
SELECT * FROM features_daily WHERE symbol IN (SELECT symbol FROM touched)
