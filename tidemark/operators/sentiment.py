"""Headline sentiment learnt from price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.diagnostics import first_loads, normalise_headline
from tidemark.operators.facts import news_articles
from tidemark.operators.moves import with_next_bar


def news_sentiment(raw_news: DataFrame, prices: DataFrame, min_articles: int = 20) -> DataFrame:
    """Each article's mean word score: how prices moved when its headline's words appeared in earlier months.

    An article's move is the return of its symbol's first bar on or after its publication date.  In each month a word scores
    the mean move of the articles with it whose bar is dated before that month, if there are `min_articles`
    of them.  So no sentiment depends on later prices, and it may serve as a model input.  Words are runs of
    letters, whatever their case; `n_words` counts those with a score, and without any the sentiment is NULL.

    Word counts are kept per month and summed up once along each word's months, not once for every month.
    """
    articles = first_loads(news_articles(raw_news)).withColumn("day", F.to_date("published_at"))
    bars = prices.select("symbol", F.col("date").alias("day"), "ret_d1")
    moves = with_next_bar(articles.select("symbol", "day").distinct(), bars).where("not is_bar").select("symbol", "day", "bar")

    found = F.array_distinct(F.regexp_extract_all(normalise_headline("headline"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    words = articles.join(moves, ["symbol", "day"]).select(
        "symbol", "article_id", "published_at", "headline", F.trunc("day", "month").alias("month"), F.trunc("bar.date", "month").alias("bar_month"),
        F.col("bar.ret_d1").alias("move"), F.explode_outer(found).alias("word"),
    )

    # A month's own row is needed for its articles, also if no move falls into it.
    seen = words.where("word is not null").selectExpr("word", "inline(array(struct(month, double(null) AS move), struct(bar_month AS month, move)))").where("month is not null")
    earlier = Window.partitionBy("word").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    scores = seen.groupBy("word", "month").agg(F.sum("move").alias("total"), F.count("move").alias("n")).select(
        "word", "month", (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("score"), F.sum("n").over(earlier).alias("n")
    ).where(F.col("n") >= max(min_articles, 1)).drop("n")
    return words.join(scores, ["word", "month"], "left").groupBy("symbol", "article_id", "published_at", "headline").agg(
        F.count("score").cast("int").alias("n_words"), F.avg("score").alias("sentiment")
    )
