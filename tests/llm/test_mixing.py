from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.support.compare import rows
from tests.support.plans import get_physical_plan
from tillworks.llm.mixing import MixtureConfig, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build three sources of 900, 90 and 10 documents, averaging 5.5 tokens per document."""
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 10
    return spark.createDataFrame(
        [(n, "w " * (n % 10), s) for n, s in enumerate(sources)], SCHEMA
    )


def test_weights_match_target_entropy_and_draws_fill_token_budgets_contiguously(docs):
    schedule_df = mix_sources(docs, MixtureConfig(entropy=0.8, max_epochs=100))
    draws = schedule_df.collect()
    weights = {draw.source: draw.weight for draw in draws}
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(
        0.8, abs=1e-5
    )
    assert weights["web"] / weights["books"] == pytest.approx(10 ** draws[0].exponent)
    for source, weight in weights.items():
        source_draws = sorted(
            (d for d in draws if d.source == source), key=lambda d: d.token_offset
        )
        end_offsets = [draw.token_offset + draw.n_tokens for draw in source_draws]
        assert [draw.token_offset for draw in source_draws] == [0, *end_offsets[:-1]]
        assert end_offsets[-2] < round(weight * 5500) <= end_offsets[-1]
        draw_counts = Counter(draw.doc_id for draw in source_draws).values()
        assert max(draw_counts) - min(draw_counts) <= 1
    assert "Python" not in get_physical_plan(schedule_df)


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    rare_draws = (
        mix_sources(docs, MixtureConfig(entropy=1, max_epochs=3))
        .filter("source IS NULL")
        .collect()
    )
    assert Counter(draw.doc_id for draw in rare_draws) == dict.fromkeys(
        range(990, 1000), 3
    )
    rare_draws.sort(key=lambda draw: draw.position)
    assert (
        len(
            {
                tuple(d.doc_id for d in rare_draws if d.epoch == epoch)
                for epoch in range(3)
            }
        )
        > 1
    )


def test_mixed_documents_match_schedule_regardless_of_partitioning(docs):
    config = MixtureConfig(budget=0.5)
    mixed_df = mixed_documents(docs.repartition(7), config)
    assert mixed_df.columns == docs.columns
    assert rows(mixed_df, "doc_id") == rows(mix_sources(docs, config), "doc_id")


def test_single_source_preserves_edge_case_rows(spark):
    edge_cases = [
        (None, "a", None),
        (1, None, None),
        (2, "", None),
        (2, "", None),
        (3, "w " * 10**5, None),
    ]
    assert (
        rows(mixed_documents(spark.createDataFrame(edge_cases, SCHEMA))) == edge_cases
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=5, max_epochs=4)
