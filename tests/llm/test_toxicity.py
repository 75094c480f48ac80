from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, read_sample_table, words
from tests.support.compare import collect_by_key, rows
from tillworks.llm import queries
from tillworks.llm.segments import find_maximal_segments
from tillworks.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Made-up words that stand in for insults in these tests.
INSULTS = ["grokk", "snarf", "blurg"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    token_lists = [words(rng, rng.randint(50, 300)) for _ in range(300)]
    for tokens in token_lists[:60]:
        tokens[10:10] = rng.choices(INSULTS, k=3)
    token_lists += [token_lists[0]] * 40
    labels = [
        (doc_id, int(not 60 <= doc_id < 300)) for doc_id in range(len(token_lists))
    ]
    labels_df = spark.createDataFrame(
        [*labels, (None, 1), (70, None)], "doc_id long, toxic int"
    )
    return fit_toxicity(make_documents_df(spark, map(" ".join, token_lists)), labels_df)


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides of it."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    i, j = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    return [
        *brute_force_segments(scores[:i], offset),
        (offset + i, offset + j, sum(scores[i:j])),
        *brute_force_segments(scores[j:], offset + j),
    ]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def test_model_learns_only_insults_despite_duplicated_toxic_text(model):
    assert set(INSULTS) <= set(model.log_odds) and len(model.log_odds) <= 2 * len(
        INSULTS
    )
    assert model.background < 0 < min(model.log_odds.values())


def test_finds_all_toxic_passages_in_very_long_text(spark, model):
    filler = "İyi calm " * 50_000
    text = f"{filler}GROKK, you snarf! {filler}blurg blurg grokk"
    score, passages = score_toxicity(make_documents_df(spark, [text]), model).first()[
        1:
    ]
    assert [text[p.start : p.end] for p in passages] == [
        "GROKK, you snarf",
        "blurg blurg grokk",
    ]
    assert score > 0.99


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    clean_rows = [(None, "calm"), (1, None), (2, ""), (3, "calm"), (3, "calm")]
    docs_df = make_documents_df(
        spark, [*clean_rows, (3, "snarf"), (4, "grokk " * 50_000)]
    )
    assert rows(drop_toxic(docs_df, model)) == clean_rows


def test_model_trained_on_single_class_rejects_nothing(spark):
    docs_df = make_documents_df(spark, ["grokk"] * 5)
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "1 AS toxic"))
    assert rows(score_toxicity(docs_df, model), "score") == [(0.0,)] * 5


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, str(data_dir / "sf0.1"))
    results = collect_by_key(scores_df, "doc_id", "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, _) in results.items()
    )
    labels = [
        row
        for row in read_sample_table(data_dir, "labels", "sf0.1")
        if results[row["doc_id"]][0]
    ]
    for label, min_recall in [(1, 0.9), (0, 0.99)]:
        predicted = [
            results[row["doc_id"]][1] for row in labels if row["toxic"] == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    sample_dir = str(data_dir / "sf0.01")
    docs_df = queries.read_table(spark, sample_dir, "documents")
    queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        docs_df, str(tmp_path)
    ) == queries.train_toxicity_model(docs_df, sample_dir)
