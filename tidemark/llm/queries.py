"""The corpus operators applied to the whole tables below a folder, with production parameters.

Each query takes a session and the folder that holds `documents.parquet`, `labels.parquet` and
`embeddings.parquet`.  Results carry doc_id or vec_id and digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, exact_dedup, licenses, line_dedup, nearest, packing, passages, quality, samples, similarity, toxicity

SAMPLE_ROWS = 10_000


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *columns)


def _remainder(divisor: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_documents(spark, root), ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents by a model fitted to at most SAMPLE_ROWS labelled ones; a fifth is held out."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = _remainder(5) == 0
    model = toxicity.fit_toxicity(samples.labelled_sample(docs, labels.where(~held_out), "toxic", SAMPLE_ROWS))
    return _decided(toxicity.score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents by a model fitted to at most SAMPLE_ROWS labelled ones; a third is held out."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = _remainder(3) == 1
    model = quality.fit_quality(samples.labelled_sample(docs, labels.where(~held_out), "quality", SAMPLE_ROWS))
    return _decided(quality.score_quality(docs, model), held_out)


def _decided(scored: DataFrame, held_out: F.Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents after losing the lines that at least ten of them share."""
    kept = line_dedup.drop_common_lines(_documents(spark, root), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents after losing every byte of passages of 400 bytes that occur again anywhere."""
    kept = passages.remove_repeats(_documents(spark, root), min_length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of 2,048 words that hold all documents, none with two of one source or two copies."""
    return packing.pack_documents(_documents(spark, root, "source"), 2048)


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    found = licenses.scan_licenses(_documents(spark, root))
    labels = [F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")]
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *labels, "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return similarity.near_duplicates(_documents(spark, root), similarity=0.8, n=5, keep=["doc_id"])


def documents_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with the same text up to the case of A-Z."""
    marked = exact_dedup.mark_copies(_documents(spark, root), keep=["doc_id"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
