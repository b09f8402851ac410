"""Symbols whose daily returns move alike.

Every two symbols have to be compared, so the work grows with the square of their number, but not the memory: symbols
are dealt to blocks, a task compares two blocks by matrix products, and only each symbol's best peers leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import finite_or_null

BLOCK = 500  # symbols; two blocks of a year's returns take a few MB
DIGITS = 12  # correlations that differ by rounding errors only are ties


def correlated_symbols(prices: DataFrame, days: int = 365, min_days: int = 60, k: int = 5) -> DataFrame:
    """For each symbol the k others with the greatest Pearson correlation of daily returns, ties by name.

    Returns of the last `days` days count, on the dates that both symbols have one.  A pair needs `min_days`
    of them, and neither symbol's returns may all be equal on them.
    """
    first = F.date_sub(prices.select(F.max("date")).scalar(), days)
    returns = prices.where(F.col("date") > first).select("symbol", (F.date_diff("date", first) - 1).alias("day"), finite_or_null("ret_d1").alias("ret")).where("ret is not null")
    series = returns.groupBy("symbol").agg(F.collect_list(F.struct("day", "ret")).alias("r")).where(F.size("r") >= min_days)

    n_blocks = F.greatest(F.ceil(prices.select(F.count_distinct("symbol")).scalar() / BLOCK), F.lit(1)).cast("int")
    dealt = series.select("symbol", "r.day", "r.ret", F.pmod(F.xxhash64("symbol"), n_blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
    pairs = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("symbol", ignore_index=True)
        x, known = np.zeros((2, len(group), days))
        for row, (day, ret) in enumerate(zip(group["day"], group["ret"], strict=True)):
            x[row, day] = ret - np.median(ret)  # keeps sums of squares near the variance
            known[row, day] = 1
        names = group["symbol"].to_numpy()
        left, right = (np.flatnonzero(group["block"] == group[side]) for side in ("low", "high"))
        n, found = _correlations(x[left], known[left], x[right], known[right], min_days)
        if group["low"].iloc[0] == group["high"].iloc[0]:
            np.fill_diagonal(found, -np.inf)
            return _best_peers(n, found, names, names, k)
        return pd.concat([_best_peers(n, found, names[left], names[right], k), _best_peers(n.T, found.T, names[right], names[left], k)])

    schema = "symbol string, peer string, n_days bigint, correlation double"
    best = pairs.groupBy("low", "high").applyInPandas(compare, schema)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank_no", rank).where(F.col("rank_no") <= k).select("symbol", "rank_no", "peer", "n_days", "correlation")


def _correlations(x: np.ndarray, known_x: np.ndarray, y: np.ndarray, known_y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every row of x with every row of y; -inf for pairs that don't count."""
    n = known_x @ known_y.T
    mean_x, mean_y = (sums / np.maximum(n, 1) for sums in (x @ known_y.T, known_x @ y.T))
    squares_x, squares_y = (x * x) @ known_y.T, known_x @ (y * y).T
    var_x, var_y = squares_x - n * mean_x**2, squares_y - n * mean_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - n * mean_x * mean_y) / np.sqrt(var_x * var_y)
    found[n < min_days] = -np.inf
    # Where little is left after subtracting the mean, rounding errors count: work out such pairs one by one.
    for i, j in np.argwhere((n >= min_days) & ((var_x <= 1e-6 * squares_x) | (var_y <= 1e-6 * squares_y))):
        both = (known_x[i] * known_y[j]) > 0
        a, b = x[i, both], y[j, both]
        constant = a.min() == a.max() or b.min() == b.max()
        found[i, j] = -np.inf if constant else np.corrcoef(a, b)[0, 1]
    return n, np.round(np.clip(found, -np.inf, 1), DIGITS)


def _best_peers(n: np.ndarray, found: np.ndarray, names: np.ndarray, peers: np.ndarray, k: int) -> pd.DataFrame:
    """The k greatest of each row; peers are in order of their names, which a stable sort keeps for ties."""
    best = np.argsort(-found, axis=1, kind="stable")[:, :k]
    row, peer = np.repeat(np.arange(len(names)), best.shape[1]), best.ravel()
    rows = pd.DataFrame({"symbol": names[row], "peer": peers[peer], "n_days": n[row, peer].astype(np.int64), "correlation": found[row, peer]})
    return rows[rows["correlation"] > -np.inf]
