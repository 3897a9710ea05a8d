"""The text operators applied to whole tables, with production settings.

Each function takes a session and the folder of the tables. Tokenizer files
are looked up in ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import (
    line_templates,
    packing,
    pieces,
    quality,
    toxicity,
    url_filter,
    vector_approximation,
    vector_links,
    vector_search,
    whitening,
)
from triplake.llm import near_duplicates as copies
from triplake.llm import repeated_passages as passages


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge_urls(_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 junk, 1 sound but abusive, 2 sound text."""
    labels = _table(spark, root, "labels")
    ratings = labels.select("doc_id", F.when(F.col("quality") == 1, 2 - F.col("toxic")).otherwise(F.col("quality")).alias("grade"))
    return quality.grade_documents(_table(spark, root, "documents"), ratings)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.piece_digests(packing.pack_documents(_table(spark, root, "documents"), path))


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these ids give back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = _table(spark, root, "documents").select("doc_id", pieces.encode(F.col("text"), path).alias("ids"))
    return rows.withColumn("decoded", pieces.decode(F.col("ids"), path))


def lines_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.search_vectors(_table(spark, root, "embeddings"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links between near-identical vectors of one label, and the vector kept of each group."""
    return vector_links.link_vectors(_table(spark, root, "embeddings"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return copies.near_duplicate_classes(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    return passages.passage_digests(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the eight directions of largest variance, whitened."""
    rows = whitening.whitened_components(_table(spark, root, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def exact_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, in whole steps of 1/64."""
    return vector_approximation.search_exactly(_table(spark, root, "embeddings"))
