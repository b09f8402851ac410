SELECT symbol, published_at, headline, sentiment FROM raw_news
