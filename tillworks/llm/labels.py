"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.grouping import broadcast_if_small
from tillworks.scratch import SaveFn


def sample_labels(
    labels: DataFrame, label_col: str, max_examples: int, save: SaveFn
) -> DataFrame:
    """Sample up to ``max_examples`` documents deterministically by a hash of the id.

    Returns ``doc_id`` and a binary ``label``. Rows with a null id or label are ignored. A document
    with conflicting labels is labelled 1.
    """
    sample = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return broadcast_if_small(save(sample), row_bytes=24)
