from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, random_prose, read_sample_table
from tests.support.compare import collect_by_key, rows
from tillworks.llm import queries
from tillworks.llm.suffix_dedup import remove_repeated_substrings
from tillworks.llm.suffix_sorting import SortedSuffixes


def brute_force_dedup(texts: list, window_size: int) -> dict[int, tuple[bytes, list]]:
    """Return the retained bytes and removed spans of each text, keyed by its index."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window_size] for t in encoded for i in range(len(t) - window_size + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (retained, [match.span() for match in re.finditer(b"\1+", removal_mask)])
        )
    return dict(enumerate(results))


def test_matches_brute_force_on_sample_data(spark, data_dir):
    documents = sorted(
        read_sample_table(data_dir, "documents", "sf0.001"),
        key=lambda row: row["doc_id"],
    )
    texts = [row["text"] for row in documents]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, spans) in brute_force_dedup(texts, 400).items()
        for n_bytes in [len(texts[doc_id].encode())]
    ]
    assert (
        rows(queries.repeated_substring_removal(spark, str(data_dir / "sf0.001")))
        == expected
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, "abcdefgh"), (9, "ab\0"), (14, "ab"), (21, "aé")]
)
def test_matches_brute_force_on_small_alphabets_across_bucket_boundaries(
    spark, size, alphabet
):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 5 * size)))
        for _ in range(4 * size)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, texts), size, bucket_suffixes=25
    )
    assert collect_by_key(result_df, "doc_id", "kept", "removed") == brute_force_dedup(
        texts, size
    )


def test_frequent_passage_shorter_than_window_is_split_across_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr("tillworks.llm.suffix_dedup._MAX_RANGES", 5)
    rng = random.Random(5)
    passage = random_prose(rng, 10)[:330]
    contexts = [random_prose(rng, 2) for _ in range(150)]
    texts = [rng.choice(contexts) + passage + rng.choice(contexts) for _ in range(200)]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, texts), bucket_suffixes=20
    )
    assert collect_by_key(result_df, "doc_id", "kept", "removed") == brute_force_dedup(
        texts, 400
    )


def test_matches_brute_force_on_periodic_and_very_long_texts(spark):
    rng = random.Random(6)
    long_text = rng.randbytes(140_000).hex()
    patterns = ["a", "ab", "abc", "-"]
    periodic_texts = [
        "".join(rng.choice(patterns) * rng.randint(1, 50) for _ in range(5))
        for _ in range(40)
    ]
    texts = [long_text, long_text[131_000:131_200], *periodic_texts]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, texts), 60, bucket_suffixes=50
    )
    assert collect_by_key(result_df, "doc_id", "kept", "removed") == brute_force_dedup(
        texts, 60
    )


def test_handles_edge_case_rows_and_exact_length_threshold(spark):
    a, b, c = (random.Random(seed).randbytes(200).hex() for seed in range(3))
    docs = [
        (None, f"<{a}>"),
        (1, f"({a})"),
        (2, None),
        (3, ""),
        (4, b),
        (4, b),
        (5, f"<{c[1:]}>"),
        (6, f"({c[1:]})"),
        (7, "x" * 400),
        (8, "y" * 401),
        (9, "z" * 200_000),
    ]
    result_df = remove_repeated_substrings(make_documents_df(spark, docs))
    assert rows(result_df, "doc_id", "n_bytes", "removed") == [
        (None, 402, [(1, 401)]),
        (1, 402, [(1, 401)]),
        (2, 0, []),
        (3, 0, []),
        (4, 400, [(0, 400)]),
        (4, 400, [(0, 400)]),
        (5, 401, []),
        (6, 401, []),
        (7, 400, []),
        (8, 401, [(0, 401)]),
        (9, 200_000, [(0, 200_000)]),
    ]


@given(st.lists(st.text("\0aé", max_size=12).map(str.encode), min_size=2, max_size=40))
def test_suffixes_sort_bytewise_and_report_longest_common_prefix(suffixes):
    sorted_suffixes = SortedSuffixes(suffixes, depth=24)
    assert [suffixes[i] for i in sorted_suffixes.order] == sorted(suffixes)
    assert sorted_suffixes.longest_matches().tolist() == [
        max(
            len(commonprefix([suffix, other]))
            for other in suffixes[:i] + suffixes[i + 1 :]
        )
        for i, suffix in enumerate(suffixes)
    ]
