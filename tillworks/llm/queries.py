"""Queries that run each corpus operator over a full table with production parameters.

Each query takes a Spark session and the directory containing ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.jaccard_join import group_near_duplicates
from tillworks.llm.licenses import BASE_NOTICES, scan_licenses
from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.mixing import mix_sources
from tillworks.llm.neighbours import build_index, find_nearest_neighbours
from tillworks.llm.pieces import PieceModel, encode_pieces
from tillworks.llm.quality_rules import judge_quality
from tillworks.llm.suffix_dedup import remove_repeated_substrings
from tillworks.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base notice positions and permissiveness score."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_NOTICES)
    )
    return scanned_df.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_sorted_distinct(F.flatten("base.labels")).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        F.col("freedom").alias("score"),
        _join_sorted_distinct(F.col("findings.expression")).alias("expressions"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document, returning the cleaned text and removed spans."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "text",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "removed",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mixture in which no source dominates."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the base and learned quality rules, and which fails."""
    quality_df = judge_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on ``docs`` using the labels in ``data_dir``, excluding the held-out third."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning counts and a hash of the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(read_table(spark, data_dir, "documents"), PieceModel.load())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
