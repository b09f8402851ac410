"""Approximate summaries against exact answers, and headline grouping
against a brute-force Python version."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import diagnostics, facts
from tidemark.sources.tables import read_table


def test_symbols_per_day_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    est = {r["date"]: r["est_symbols"] for r in jobs.approx_news_symbols_per_day(spark, root).collect()}
    news = read_table(spark, root, "raw_news").where(F.col("symbol").isNotNull() & F.col("published_at").isNotNull())
    exact = {r["date"]: r["n"] for r in news.groupBy(F.to_date("published_at").alias("date"))
             .agg(F.count_distinct("symbol").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95


def test_heavy_hitters_bounds(spark, data_dir):
    root = f"{data_dir}/odd"
    news = read_table(spark, root, "raw_news").where(F.col("symbol").isNotNull())
    n = news.count()
    exact = {r["symbol"]: r["count"] for r in news.groupBy("symbol").count().collect()}
    got = {r["symbol"]: r["est_rows"] for r in jobs.approx_top_news_symbols(spark, root).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_return_quartiles_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fct = facts.fct_prices_daily(read_table(spark, root, "raw_prices")).toPandas()
    fct = fct[np.isfinite(fct["ret_d1"].astype(float))]
    by_date = {d: np.sort(g["ret_d1"].to_numpy(float)) for d, g in fct.groupby("date")}
    rows = jobs.approx_return_quantiles(spark, root).collect()
    assert len(rows) == len(by_date)
    for r in rows:
        values = by_date[r["date"]]
        n = len(values)
        assert r["n"] == n
        for p, q in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks), "value must be one of the date's returns"
            target = math.ceil(p * n)
            assert min(abs(ranks - target)) <= max(1, 0.01 * n)


def test_duplicate_headlines_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    arts = facts.news_articles(read_table(spark, root, "raw_news")).where(F.col("article_id").isNotNull())
    rows = arts.select("symbol", F.to_date("published_at").alias("date"), "article_id", "headline").collect()
    groups = defaultdict(set)
    for r in rows:
        norm = diagnostics.normalise_headline_text(r["headline"])
        if norm:
            groups[(r["symbol"], r["date"], norm)].add(r["article_id"])
    want = {k: len(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r["symbol"], r["date"], r["norm_headline"]): r["n_articles"]
           for r in jobs.duplicate_headlines(spark, root).collect()}
    assert got == want


def test_headline_normalisation_laws():
    norm = diagnostics.normalise_headline_text
    assert norm("  Café   Opens\tNew  STORE ") == norm("café opens new store") == "café opens new store"
    assert norm("   ") == ""
    assert norm(None) is None


def test_composed_and_decomposed_accents_match():
    composed = "Café Opens"
    decomposed = "Café Opens"
    assert diagnostics.normalise_headline_text(composed) == diagnostics.normalise_headline_text(decomposed)
