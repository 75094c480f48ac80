from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from tests.llm.corpus import make_documents_df, random_prose, read_sample_table
from tests.support.compare import collect_by_key, rows
from tests.support.plans import get_physical_plan
from tillworks.llm.quality_rules import rules_to_case_when, judge_quality, learn_rules
from tillworks.llm.queries import read_table
from tillworks.llm.text_statistics import compute_text_statistics

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark, data_dir):
    rng = random.Random(1)
    texts = [row["text"] for row in read_sample_table(data_dir, "documents")]
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "😀 x\x0by\r\nx\nx\r\nx",
        "a b c " * 50_000,
    ]
    texts += [
        "".join(rng.choices("ab#  \n\t", k=rng.randint(0, 60))) for _ in range(200)
    ]
    stats_df = compute_text_statistics(make_documents_df(spark, texts))
    expected = [brute_force_counts(text or "") for text in texts]
    assert collect_by_key(stats_df, "doc_id", *COUNT_COLUMNS) == dict(
        enumerate(expected)
    )
    assert not re.search("Exchange|EvalPython|InArrow", get_physical_plan(stats_df))


def test_learns_decision_list_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 3)), columns=["x", "y", "z"])
    true_labels = examples.eval("x > 0.9 or (y <= 0.4 and z > 0.6)").to_numpy()
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        {name: examples[name].to_numpy()[:4000] for name in examples},
        noisy_labels[:4000],
    )
    assert sorted(sorted(t.feature for t in r.thresholds) for r in rules) == [
        ["x"],
        ["y", "z"],
    ]
    predictions_df = spark.createDataFrame(examples[4000:]).select(
        rules_to_case_when(rules).isNotNull()
    )
    assert (
        np.mean([row[0] for row in predictions_df.collect()] == true_labels[4000:])
        > 0.98
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.01"), t) for t in ("documents", "labels")
    )
    predictions_df = judge_quality(docs, labels.where("doc_id % 3 != 0")).where(
        "NOT base_failed"
    )
    held_out = rows(
        predictions_df.join(labels.where("doc_id % 3 = 0"), "doc_id"), "kept", "quality"
    )
    assert (False, 0) in held_out
    assert np.mean([prediction == label for prediction, label in held_out]) >= 0.96


def test_applies_only_base_rules_without_valid_labels(spark):
    clean_text = random_prose(random.Random(2), 6)
    docs = make_documents_df(
        spark,
        [
            (None, clean_text),
            (1, clean_text),
            (1, clean_text),
            (2, None),
            (3, "again " * 60),
        ],
    )
    labels = spark.createDataFrame(
        [(None, 0), (1, None), (9, 0)], "doc_id long, quality int"
    )
    assert rows(judge_quality(docs, labels), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (3, False),
    ]
