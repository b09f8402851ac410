"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: str = "true") -> DataFrame:
    """At most `rows` documents with a label, half of them of each class where both suffice: `text`, `label`.

    The choice depends on doc_id alone, so it is the same at every run.  Rows without a
    doc_id or label and those not meeting `where` are left out.
    """
    known = labels.where(where).where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.where("doc_id is not null")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    halves = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows // 2) for value in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # at most `rows` pairs of numbers
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
