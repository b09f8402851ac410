"""Large price moves: what explains them, which of them come from restated prices only, and prices free of those."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import finite_or_null, nan_to_null
from tidemark.operators.facts import by_symbol_in_date_order, current_bars, daily_bars, fct_earnings, fct_prices_daily, news_articles, with_returns


def with_next_bar(days: DataFrame, bars: DataFrame) -> DataFrame:
    """The given days (symbol, day) and bars (symbol, day, ret_d1), told apart by `is_bar`, each with the symbol's
    first bar on or after that day as `bar` (date, ret_d1); NULL if there is none yet."""
    days = days.select("symbol", "day", F.lit(False).alias("is_bar"), F.lit(None).cast("double").alias("ret_d1"))
    days = days.unionByName(bars.select("symbol", "day", F.lit(True).alias("is_bar"), "ret_d1"))
    # From the last day back, a day's bar before its news: the bar met last is the next one.
    so_far = Window.partitionBy("symbol").orderBy(F.desc("day"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("bar", F.last(F.when(F.col("is_bar"), F.struct(F.col("day").alias("date"), "ret_d1")), ignorenulls=True).over(so_far))


def explain_moves(raw_prices: DataFrame, raw_news: DataFrame, raw_earnings: DataFrame, min_move: float = 0.05) -> DataFrame:
    """Daily returns of at least `min_move` either way, with the symbol's news and earnings since its previous bar.

    Every day with news or earnings is first given the symbol's next bar, that day's own included, so that
    weekend news counts for Monday's.  This takes one window over the symbol's days.  Articles are then
    joined to moves by their exact day, without comparing those of a symbol with all its moves.
    """
    articles = news_articles(raw_news).select("symbol", F.to_date("published_at").alias("day"), "article", "headline")
    reports = fct_earnings(raw_earnings).select("symbol", F.col("date").alias("day"), "surprise_pct")
    bars = fct_prices_daily(raw_prices).select("symbol", F.col("date").alias("day"), "ret_d1")

    days = with_next_bar(articles.select("symbol", "day").unionByName(reports.select("symbol", "day")).distinct(), bars).where(F.abs("bar.ret_d1") >= min_move)
    moves = days.where("is_bar").select("symbol", F.col("day").alias("date"), "ret_d1")
    near = days.where("not is_bar").select("symbol", "day", "bar.date")

    news = articles.join(near, ["symbol", "day"]).groupBy("symbol", "date").agg(
        F.count_distinct("article").alias("n_articles"), F.sort_array(F.collect_set("headline")).alias("headlines")
    )
    reported = reports.join(near, ["symbol", "day"]).groupBy("symbol", "date").agg(
        F.max("day").alias("report_date"), F.max_by("surprise_pct", "day").alias("surprise_pct")
    )
    return moves.join(news, ["symbol", "date"], "left").join(reported, ["symbol", "date"], "left").select(
        "symbol", "date", "ret_d1", F.coalesce("n_articles", F.lit(0).cast("bigint")).alias("n_articles"),
        F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"), "report_date", "surprise_pct",
    )


def restated_returns(raw_prices: DataFrame, min_diff: float = 0.001) -> DataFrame:
    """Daily returns that differ by more than `min_diff` between loads, as the provider restated a price.

    A load that holds a bar and the one before it gives a return of its own; its copies count once.  `min_ret`
    and `max_ret` span these and the fact's return.  Only bars whose close differs between loads can make a
    difference, so only returns that touch one are looked up in the loads.
    """
    closes = raw_prices.where("symbol is not null and ts is not null").withColumn("close", nan_to_null("close")).where("close is not null")
    closes = closes.groupBy("symbol", "ts", "load_ts").agg(F.max("close").alias("close"))
    restated = closes.groupBy("symbol", "ts").agg((F.min("close") < F.max("close")).alias("restated")).where("restated")

    w = by_symbol_in_date_order()
    bars = with_returns(daily_bars(current_bars(raw_prices))).select("symbol", "date", "ts", "ret_d1")
    bars = bars.join(restated, ["symbol", "ts"], "left").withColumn("earlier_ts", F.lag("ts").over(w)).withColumn("earlier_restated", F.lag("restated").over(w))
    doubtful = bars.where("ret_d1 is not null and (restated or earlier_restated)")
    ends = doubtful.selectExpr("symbol", "date", "ret_d1", "inline(array(struct(ts, true AS is_later), struct(earlier_ts AS ts, false AS is_later)))")

    returns = ends.join(closes, ["symbol", "ts"]).groupBy("symbol", "date", "ret_d1", "load_ts").agg(
        (F.max(F.when(F.col("is_later"), F.col("close"))) / F.nullif(F.max(F.when(~F.col("is_later"), F.col("close"))), F.lit(0.0)) - 1).alias("ret")
    )
    spans = returns.where("ret is not null").groupBy("symbol", "date", "ret_d1").agg(
        F.count("*").alias("n_loads"), F.least("ret_d1", F.min("ret")).alias("min_ret"), F.greatest("ret_d1", F.max("ret")).alias("max_ret")
    )
    return spans.where(F.col("max_ret") - F.col("min_ret") > min_diff).select("symbol", "date", "ret_d1", "n_loads", "min_ret", "max_ret")


def spliced_prices_daily(raw_prices: DataFrame) -> DataFrame:
    """Adjusted closes and their returns, each return taken within one load wherever a load holds both of its bars.

    A provider that restates prices (for a split, say) sends new closes for the bars it still returns, while older bars
    keep the old scale; a return across that seam is false.  The newest load that holds both bars tells the
    true one, and all earlier closes are brought to the scale of the symbol's last.  Closes that are missing, infinite or 0
    are left out.  Two bars last seen in the same load, or never restated, need no look at the loads.
    """
    usable = F.nullif(finite_or_null("close"), F.lit(0.0))
    closes = raw_prices.where("symbol is not null and ts is not null").withColumn("close", usable).where("close is not null")
    closes = closes.groupBy("symbol", "ts", "load_ts").agg(F.max("close").alias("close"))
    restated = closes.groupBy("symbol", "ts").agg((F.min("close") < F.max("close")).alias("restated")).where("restated")

    w = by_symbol_in_date_order()
    bars = daily_bars(current_bars(raw_prices)).withColumn("close", usable).where("close is not null").select("symbol", "date", "ts", "close", "load_ts")
    bars = bars.join(restated, ["symbol", "ts"], "left")
    for name in ("ts", "close", "load_ts", "restated"):
        bars = bars.withColumn(f"earlier_{name}", F.lag(name).over(w))
    seams = bars.where("(restated or earlier_restated) and load_ts <> earlier_load_ts")
    ends = seams.selectExpr("symbol", "date", "inline(array(struct(ts, true AS is_later), struct(earlier_ts AS ts, false AS is_later)))")
    pairs = ends.join(closes, ["symbol", "ts"]).groupBy("symbol", "date", "load_ts").agg(
        F.max(F.when(F.col("is_later"), F.col("close"))).alias("later"), F.max(F.when(~F.col("is_later"), F.col("close"))).alias("earlier")
    )
    true = pairs.where("later is not null and earlier is not null").groupBy("symbol", "date").agg(F.max_by(F.col("later") / F.col("earlier"), "load_ts").alias("ratio"))

    # By how much the step between two bars was restated: exactly 1 where it wasn't, so that such closes stay as they are.
    step = F.coalesce(F.col("close") / F.col("earlier_close") / F.col("ratio"), F.lit(1.0))
    later_steps = F.product("step").over(Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1))
    adjusted = bars.join(true, ["symbol", "date"], "left").withColumn("step", step).select(
        "symbol", "date", F.col("close").alias("own_close"), (F.col("close") * F.coalesce(later_steps, F.lit(1.0))).alias("close")
    )
    # Scaling leaves rounding errors, which must not make a move of an unchanged price.
    moves = [F.when(F.abs(c) < 1e-12, 0.0).otherwise(F.col(c)).alias(c) for c in ("ret_d1", "ret_5d", "vol_20d")]
    return with_returns(adjusted).select("symbol", "date", F.col("own_close").alias("close"), F.col("close").alias("adj_close"), *moves)
