from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, random_prose, read_sample_table, words
from tests.support.compare import collect_by_key, rows
from tillworks.llm import queries
from tillworks.llm.line_dedup import TextSplitter, remove_repeated_lines

WHOLE_LINES = TextSplitter(in_parts=False)


def test_whole_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    line_pool = [random_prose(rng, 1, 3) for _ in range(300)]
    texts = [
        "\n".join([line_pool[0], *rng.choices(line_pool, k=rng.randint(0, 6))])
        for _ in range(150)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append(
            [line for line in text.split("\n") if not (line in seen or seen.add(line))]
        )
    docs = make_documents_df(spark, texts).repartition(5)
    actual = collect_by_key(
        remove_repeated_lines(docs, WHOLE_LINES, min_words=1), "doc_id", "text"
    )
    assert actual == dict(enumerate(map("\n".join, expected)))


def test_removed_spans_use_original_offsets_and_have_earlier_occurrence(
    spark, data_dir
):
    originals = {
        row["doc_id"]: row["text"] for row in read_sample_table(data_dir, "documents")
    }
    actual = rows(queries.repeated_line_removal(spark, str(data_dir / "sf0.01")))
    seen = set()
    for doc_id, text, n_removed, _, spans in actual:
        original = remaining = originals[doc_id]
        for start, end, _ in reversed(spans):
            remaining = remaining[:start] + remaining[end:]
        assert (text, n_removed) == (remaining, len(original) - len(remaining))
        for digest, (offset, _, _) in TextSplitter().of(original):
            assert digest in seen or not any(
                start <= offset < end for start, end, _ in spans
            )
            seen.add(digest)
    assert len(actual) == len(originals) and any(row[2] for row in actual)


def test_removes_long_duplicate_passage_at_any_position_and_keeps_short_line(spark):
    rng = random.Random(2)
    passage = random_prose(rng, 6)
    short_line = random_prose(rng, 1)
    a, b, c, d, e, f = (random_prose(rng, 3) for _ in range(6))
    texts = [
        f"{a}\n{passage}\n{short_line}",
        f"{b}\n{passage}\n{c}",
        f"{d} {passage} {e}",
        f"{f}\n{short_line}",
    ]
    actual = collect_by_key(
        remove_repeated_lines(make_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == {0: texts[0], 1: f"{b}\n{c}", 2: f"{d} {e}", 3: texts[3]}


def test_detects_51_word_passage_inside_unpunctuated_lines(spark):
    rng = random.Random(3)
    passages = [words(rng, 51) for _ in range(100)]
    texts = [
        " ".join(words(rng, 30) + passage + words(rng, 30)) for passage in passages * 2
    ]
    removed = collect_by_key(
        remove_repeated_lines(make_documents_df(spark, texts)), "doc_id", "removed"
    )
    assert [len(removed[doc_id]) for doc_id in range(200)] == [0] * 100 + [1] * 100


def test_deduplicates_normalized_paragraphs_keeping_top_ranked_occurrence(spark):
    docs = make_documents_df(
        spark,
        [
            "one\n\nThe ﬁrst\nStraße",
            "THE  FIRST STRASSE\r\n\r\ntwo",
            "the first strasse",
        ],
    )
    rank = F.when(F.col("doc_id") < 2, -F.col("doc_id"))
    deduped_df = remove_repeated_lines(
        docs, TextSplitter("paragraph"), min_words=1, rank=rank
    )
    assert collect_by_key(deduped_df, "doc_id", "text") == {
        0: "one",
        1: "THE  FIRST STRASSE\r\n\r\ntwo",
        2: "",
    }


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a\nb"),
        (4, "a\nb"),
        (None, "a\nc"),
        (5, "z\n" * 100_000),
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, edge_cases), min_words=1
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        *edge_cases[:5],
        (5, "z\n"),
    ]
