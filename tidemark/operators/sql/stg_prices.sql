SELECT symbol,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts) AS trade_time,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM raw_prices
