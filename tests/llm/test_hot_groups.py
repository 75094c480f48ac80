"""Data skew tests: a hot key with a third of all rows is split across tasks. URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import words
from tests.support.compare import collect_by_key
from tests.support.plans import NO_AUTO_OPTIMIZATION_CONF, configured
from tests.support.work import observed
from tillworks.llm import grouping
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.mixing import mixed_documents
from tillworks.llm.suffix_dedup import remove_repeated_substrings
from tillworks.scratch import materialize

ROWS = 9_000
NEAR_DUPLICATE_IDS = range(1, 60, 3)
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a skewed corpus where every third row is the same base text plus one unique word.

    Those rows share one source. A few other rows fall just below the similarity threshold.
    """
    rng = random.Random(1)
    base_words = words(rng, 100)

    def generate_words(n: int) -> list[str]:
        if n % 3 == 0:
            return [*base_words, f"edit{n}"]
        if n in NEAR_DUPLICATE_IDS:
            return base_words[n // 3 : n // 3 + 86] + words(rng, 14)
        return words(rng, 100)

    records = [
        (n, " ".join(generate_words(n)), f"site{n % 3 and n}") for n in range(ROWS)
    ]
    return materialize(spark.createDataFrame(records, SCHEMA))


@pytest.fixture
def unaided(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    with configured(spark, NO_AUTO_OPTIMIZATION_CONF):
        yield


def pages_of_each_source(docs):
    url_expr = "concat('http://', source, '.example/', doc_id) AS url"
    return extract_main_text(
        docs.selectExpr("doc_id AS page_id", url_expr, "'Home<p>' || text AS html")
    )


def repeated_substrings_in_small_buckets(docs):
    return remove_repeated_substrings(docs, bucket_suffixes=500)


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        repeated_substrings_in_small_buckets,
        mixed_documents,
        pages_of_each_source,
    ],
)
def test_skewed_passage_source_or_host_is_distributed_across_tasks(
    spark, lopsided, unaided, operator
):
    with observed(spark) as metrics:
        operator(lopsided).write.format("noop").mode("overwrite").save()
    assert metrics.busiest_share(least_rows=ROWS // 4) < 0.2


def test_skewed_near_duplicate_group_is_distributed_across_tasks(
    spark, lopsided, unaided
):
    with observed(spark) as metrics:
        groups_df = group_near_duplicates(
            lopsided, SimilarityConfig(fragments=2, bucket_postings=20_000)
        )
    components = collect_by_key(groups_df, "doc_id", "component_id")
    assert all(
        components[n] == (n % 3 and n)
        for n in range(ROWS)
        if n not in NEAR_DUPLICATE_IDS
    )
    assert metrics.busiest_share(least_rows=ROWS // 4) < 0.2
