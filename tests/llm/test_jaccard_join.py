from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, read_sample_table, words
from tests.support.compare import collect_by_key, rows
from tests.support.plans import configured
from tests.support.work import observed
from tillworks.llm import grouping, jaccard_join, queries
from tillworks.llm.grouping import connected_components, with_group_min
from tillworks.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tillworks.scratch import materialize


def shingles(text: str | None, n: int) -> frozenset:
    tokens = tuple((text or "").encode().lower().split())
    return frozenset(
        tokens[i : i + n] for i in range(max(len(tokens) - n + 1, 1)) if tokens
    )


def is_link(left: frozenset, right: frozenset, threshold_percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(left) + len(right) - overlap
    )


def brute_force_groups(
    texts: list, config: SimilarityConfig
) -> dict[int, tuple[int, int]]:
    shingle_sets = [shingles(text, config.words) for text in texts]
    group_ids = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if group_ids[a] != group_ids[b] and is_link(
            shingle_sets[a], shingle_sets[b], config.percent
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return dict(enumerate(zip(map(len, shingle_sets), group_ids)))


def generate_edited_texts(seed: int, count: int) -> list[str]:
    """Generate chained edits of a few base texts, many of them near the similarity threshold.

    All texts end with the same suffix.
    """
    rng = random.Random(seed)
    variants = [words(rng, rng.randint(20, 90)) for _ in range(12)]
    while len(variants) < count:
        edited = list(rng.choice(variants))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 3)] = words(rng, rng.randint(0, 3))
        variants.append(edited)
    return [" ".join(tokens) + " one two three four five six" for tokens in variants]


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    records = sorted(
        read_sample_table(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    groups_df = queries.near_duplicate_components(spark, str(data_dir / "sf0.01"))
    expected = brute_force_groups([row["text"] for row in records], SimilarityConfig())
    assert collect_by_key(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_groups_near_threshold_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    texts = generate_edited_texts(1, 400)
    config = SimilarityConfig(bucket_postings=2_000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = group_near_duplicates(make_documents_df(spark, texts), config)
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(texts, config)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_edited_texts(2, 200)
    config = SimilarityConfig(words=3, percent=60, fragments=3)
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, texts), config)
    shingle_sets = {
        set_id: shingles(texts[doc_id], 3)
        for doc_id, set_id in rows(members_df, "doc_id", "set_id")
    }
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
        if is_link(shingle_sets[a], shingle_sets[b], 60)
    ]
    assert (
        rows(
            pairs_df.select(F.least("a", "b"), F.greatest("a", "b"), "overlap").toDF(
                *"abn"
            )
        )
        == expected
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard_join._FragmentJoin.links

    def counting_links(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_links(join, candidates)

    monkeypatch.setattr(jaccard_join._FragmentJoin, "links", counting_links)
    base_words = words(random.Random(3), 120)
    texts = [
        " ".join([*base_words[: n % 120], f"edit{n}", *base_words[n % 120 :]])
        for n in range(1500)
    ]
    groups_df = group_near_duplicates(make_documents_df(spark, texts))
    assert rows(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_bucketing_avoids_shuffling_all_shingles_at_once(spark):
    texts = [" ".join(f"w{n}x{i}" for i in range(2_000)) for n in range(100)]
    texts += [f"{text} more" for text in texts[:3]]
    config = SimilarityConfig(bucket_postings=2_000)
    with observed(spark) as metrics:
        groups_df = group_near_duplicates(make_documents_df(spark, texts), config)
    expected = brute_force_groups(texts, config)
    assert collect_by_key(groups_df, "doc_id", "n_shingles", "component_id") == expected
    # Skip the largest shuffle: with buckets this small, hot shingle detection samples every text.
    *other_shuffle_bytes, _ = sorted(metrics.shuffled_bytes)
    total_hash_bytes = 8 * sum(size for size, _ in expected.values())
    assert max(other_shuffle_bytes) < 0.6 * total_hash_bytes


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    retained_rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a b"),
        (6, "É"),
        (7, "é"),
        (8, "1 2 3 4 5 6 7 8"),
        (10, "1 2 3 4 5 6"),
        (11, long_text),
    ]
    duplicate_rows = [
        (4, "a b"),
        (5, "A\tB"),
        (9, "1 2 3 4 5 6 7"),
        (12, long_text + " more"),
    ]
    assert (
        rows(
            drop_near_duplicates(
                make_documents_df(spark, retained_rows + duplicate_rows)
            )
        )
        == retained_rows
    )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), materialize
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 200], 100
    )
    assert collect_by_key(components_df, "node", "root") == expected


def test_adds_group_min_to_every_row_of_hot_key(spark):
    skewed_df = spark.range(30_000).withColumn("key", F.least("id", F.lit(5)))
    result_df = with_group_min(skewed_df, "key", F.col("id"), "id", materialize)
    assert result_df.filter("least = key").count() == result_df.count() == 30_000


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
