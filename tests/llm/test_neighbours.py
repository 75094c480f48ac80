from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import read_sample_table
from tests.support.compare import rows
from tillworks.llm import queries
from tillworks.llm.neighbours import Quantizer, build_index, find_nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def assert_near_brute_force(
    actual: list[tuple], vectors: np.ndarray, every: int, k: int
) -> None:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, neighbour)
        for query in range(0, len(vectors), every)
        for neighbour in np.argsort(-scores[query], kind="stable")[:k]
    }
    assert [rank for _, rank, _, _ in actual] == list(range(1, k + 1)) * (
        len(expected) // k
    )
    assert len(
        expected & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.99 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [scores[r[0], r[2]] for r in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_recall_on_sample_data(spark, data_dir):
    records = sorted(
        read_sample_table(data_dir, "embeddings", "sf0.1"),
        key=lambda row: row["vec_id"],
    )
    actual = rows(queries.embedding_neighbours(spark, str(data_dir / "sf0.1")))
    assert_near_brute_force(
        actual, np.array([row["embedding"] for row in records]), every=20, k=20
    )


def test_recall_across_tiles_with_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        3
        + rng.normal(size=(5, 24))[rng.integers(5, size=900)]
        + rng.normal(size=(900, 24))
    )
    vectors = (
        (vectors * rng.uniform(0.8, 1.2, (900, 1))).astype(np.float32).astype(float)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(vectors_df, sample_size=50)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 3 = 0"), k=5, tile_values=64 * 200
    )
    assert_near_brute_force(rows(neighbours_df), vectors, every=3, k=5)


def test_quantization_error_bound_holds_and_prunes_most_vectors():
    vectors, query = np.split(
        np.random.default_rng(2).normal(size=(20_001, 64)), [20_000]
    )
    quantizer = Quantizer(seed=0, centres={})
    codes, scales, errors = quantizer.encode(vectors)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    estimates = scales * (signs @ (query[0] @ quantizer.rotation(64)))
    exact = vectors @ query[0]
    margins = 3 * errors * np.linalg.norm(query)
    assert np.mean(np.abs(estimates - exact) <= margins) > 0.995
    assert np.mean(estimates + margins >= np.sort(exact)[-20]) < 0.06


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [
            (0, [1.0, 0.0]),
            (3, [2.0, 1.0]),
            (3, [2.0, 1.0]),
            (2, [2.0, -1.0]),
            (1, [-1.0, 0.0]),
            (4, [9.0, 9.0, 9.0]),
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
        SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert rows(neighbours_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_breaks_ties_between_identical_vectors_by_id(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(400)], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=3
    )
    assert rows(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]
