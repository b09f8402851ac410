SELECT symbol, ts, load_ts, 'null_key' AS violation FROM raw_prices WHERE symbol IS NULL OR ts IS NULL
UNION ALL SELECT symbol, ts, load_ts, 'null_close' FROM raw_prices WHERE close IS NULL
UNION ALL SELECT symbol, ts, load_ts, 'nan_value' FROM raw_prices
  WHERE isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume)
UNION ALL SELECT symbol, ts, load_ts, 'zero_close' FROM raw_prices WHERE close = 0
UNION ALL SELECT symbol, ts, load_ts, 'high_below_low' FROM raw_prices
  WHERE high IS NOT NULL AND low IS NOT NULL AND high < low
