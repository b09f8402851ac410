SELECT symbol, ts,
       DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       load_ts
FROM raw_prices
WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY load_ts DESC) = 1
