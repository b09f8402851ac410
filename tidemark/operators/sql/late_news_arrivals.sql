-- needs: first_loads
SELECT symbol, article_id, published_at, first_load_ts,
       (epoch_us(first_load_ts) - epoch_us(published_at)) / 3.6e9 AS delay_hours
FROM first_loads
WHERE (epoch_us(first_load_ts) - epoch_us(published_at)) / 3.6e9 > 24 * 7
