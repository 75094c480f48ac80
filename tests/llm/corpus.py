"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su tü va we xi yo zu".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(
    rng: random.Random, n_sentences: int, words_per_sentence: int = 10
) -> str:
    """Generate a single line of random sentences."""
    return " ".join(
        " ".join(words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(n_sentences)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a DataFrame of up to three partitions from texts (IDs from 0) or (ID, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def read_sample_table(data_dir: Path, name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_dir / scale / f"{name}.parquet").to_pylist()
