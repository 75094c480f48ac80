"""Compare each query with its reference SQL on sample, corrupted and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_reference_sql
from tests.support.damage import DataCorruptor
from tests.support.plans import assert_scalable_plan
from tests.support.raw_data import RawLayerBuilder
from tillworks.queries import get_queries_by_name
from tillworks.queries.plain_sql import has_plain_sql
from tillworks.sources.schemas import REQUIRED_TABLE_SCHEMAS

QUERIES = get_queries_by_name()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]


@pytest.fixture(scope="module", params=["sample", "damaged", "empty"])
def raw_dir(request, spark, data_dir, tmp_path_factory) -> str:
    sample_dir = data_dir / "sf0.01"
    if request.param == "sample":
        return str(sample_dir)
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "damaged":
        return DataCorruptor(seed=7).copy(sample_dir, tmp_dir)
    builder = RawLayerBuilder(tmp_dir)
    for table in REQUIRED_TABLE_SCHEMAS:
        builder.add(table)
    return builder.dir


@pytest.fixture(scope="module")
def comparisons(request, spark, raw_dir):
    """Yield a future per selected query, run concurrently as no single query uses all cores."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, raw_dir)
        assert_scalable_plan(result_df)
        assert_matches_reference_sql(result_df, name, raw_dir)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_query, name)
        for name in QUERIES_WITH_SQL
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_exempt_queries_lack_reference_sql():
    tested_separately = {
        "customer_segments",
        "full_check_suite",
        "scheduled_incremental_run",
    }
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == tested_separately
