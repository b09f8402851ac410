"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that its predecessor kept and returns the same columns, but for
the last, which returns where each document goes.  Between stages the rows are written to the
shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, packing, passages, samples, similarity, toxicity
from tidemark.llm.queries import SAMPLE_ROWS
from tidemark.llm.storage import stored


def _as_before(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs`, with n_chars counted again where it is one of them."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[f"`{name}`" for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it is fitted to the labelled ones among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(samples.labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return toxicity.score_toxicity(docs, model, score="_toxicity").where("_toxicity < 0.5").select(*[f"`{c}`" for c in docs.columns])


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return _as_before(docs, line_dedup.drop_common_lines(docs, min_documents=10))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike, the one with the least doc_id."""
    classes = similarity.near_duplicates(docs, similarity=0.8, n=5)
    first = Window.partitionBy("class_id").orderBy(F.col("doc_id").asc_nulls_last(), "sequence_id", "text")
    return _as_before(docs, classes.withColumn("_place", F.row_number().over(first)).where("_place = 1"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which every passage of more than 50 words stays in one place only."""
    cut = passages.remove_repeats(docs, min_length=51, keep_first=True, words=True)
    return _as_before(docs, cut.withColumn("text", F.expr("cast(kept AS string)")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes in sequences of 2,048 words."""
    return packing.pack_documents(docs, 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the documents table on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
