"""Tests common to all operators: empty input, and extra columns that collide with internal names."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tests.support.plans import get_physical_plan
from tillworks.llm import queries

QUERIES = [
    queries.license_scan,
    queries.embedding_neighbours,
    queries.repeated_line_removal,
    queries.source_mixture,
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.page_main_text,
    queries.toxicity_scores,
    queries.repeated_substring_removal,
    queries.piece_encoding,
]


@pytest.fixture(scope="module")
def variants(spark, data_dir, tmp_path_factory) -> Path:
    """Write two variants of the sample tables.

    One is empty. The other has a column for every name-like string literal in the operators' code.
    """
    source_code = "".join(
        path.read_text() for path in Path(queries.__file__).parent.glob("*.py")
    )
    internal_names = set(re.findall(r'"([a-z_]+)"', source_code))
    output_dir = tmp_path_factory.mktemp("variants")
    for table_name in ("documents", "embeddings", "labels", "pages"):
        df = queries.read_table(spark, str(data_dir / "sf0.001"), table_name)
        df.limit(0).write.parquet(f"{output_dir}/empty/{table_name}.parquet")
        extra_columns = dict.fromkeys(
            sorted(internal_names - set(df.columns)), F.lit("clash")
        )
        df.withColumns(extra_columns).write.parquet(
            f"{output_dir}/clashing/{table_name}.parquet"
        )
    return output_dir


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_ignores_extra_columns_and_handles_empty_input(
    spark, data_dir, variants, query
):
    baseline_df = query(spark, str(data_dir / "sf0.001"))
    empty_df = query(spark, f"{variants}/empty")
    assert rows(query(spark, f"{variants}/clashing")) == rows(baseline_df) != []
    assert (empty_df.dtypes, rows(empty_df)) == (baseline_df.dtypes, [])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(baseline_df)
    )
