"""Helpers for running Python functions over Arrow batches, bounded by bytes rather than rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, replacing null with empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` to Arrow batch slices of a few megabytes each.

    ``transform`` returns the output columns, or an empty sequence to emit no rows.

    Spark's default batches are much larger, and it holds several copies of each off-heap. This
    function therefore lowers the session's batch size limit, unless it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, SLICE_BYTES * 3 // 4)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                if columns := transform(batch_slice):
                    yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    schema: str,
    input_cols: Sequence[Column | str],
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and append its output to ``passthrough_cols``."""
    n_passthrough = len(passthrough_cols)

    def transform(batch: pa.RecordBatch) -> list:
        arguments = [column.to_pylist() for column in batch.columns[n_passthrough:]]
        return [*batch.columns[:n_passthrough], *zip(*map(func, *arguments))]

    input_df = df.select(*passthrough_cols, *input_cols)
    output_schema = StructType(
        [*input_df.schema.fields[:n_passthrough], *StructType.fromDDL(schema).fields]
    )
    positional_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    return map_slices(positional_df, transform, output_schema)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def to_list_array(
    offsets: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
