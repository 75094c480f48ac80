"""Maximum inner product search using one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is centred, normalised and randomly rotated, and its sign bits form its code. Two
per-vector scalars turn the inner product of a code and a rotated query into an unbiased estimate
and an error bound. Only vectors whose upper bound reaches the k-th best exact score are reranked.

The search is partitioned into tiles, each pairing one query block with one index shard, both of
bounded size. Neither side is broadcast, and rows are hash-partitioned by id so that duplicate
vectors do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.tasks import map_slices
from tillworks.scratch import materialize

MIN_CODE_BITS = 256
_QUERY_BATCH_SIZE = 128
_SHORTLIST_FACTOR = 4
_TILE_KEY = ["dimension", "shard", "block"]
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a rotation seed and a centroid per vector dimension."""

    seed: int
    centres: dict[int, np.ndarray]

    def centre(self, dimension: int) -> np.ndarray:
        return self.centres.get(dimension, np.zeros(dimension))

    def rotation(self, dimension: int) -> np.ndarray:
        """Return a random matrix with orthonormal rows.

        Low-dimensional vectors are projected into more dimensions, which tightens the error bound.
        """
        n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        gaussian = np.random.default_rng(self.seed).standard_normal((n_bits, dimension))
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits, bias-correction scale and standard error of each vector."""
        unit_vectors, norms = _normalise_vectors(
            vectors - self.centre(vectors.shape[1])
        )
        rotated = unit_vectors @ self.rotation(vectors.shape[1])
        n_bits = rotated.shape[1]
        cosine = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1.0
        )
        error = np.sqrt(np.maximum(1 - cosine**2, 0) / (n_bits - 1)) / cosine
        return (
            np.packbits(rotated > 0, axis=1),
            norms / cosine / math.sqrt(n_bits),
            norms * error,
        )


@dataclass(frozen=True)
class QuantizedIndex:
    """A quantizer and the vectors it encoded.

    ``rows`` has the columns ``vec_id``, ``embedding``, ``code``, ``scale`` and ``error``.
    """

    quantizer: Quantizer
    rows: DataFrame


def build_index(
    vectors: DataFrame, sample_size: int = 2_000, seed: int = 0
) -> QuantizedIndex:
    """Build a quantized index from the ``vec_id`` and ``embedding`` columns.

    Only the centroids are fitted, using a sample. Rows are dropped if the id is null, or if the
    vector is null, empty, all zeros or has a null or non-finite component. Other columns are
    ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    samples: dict[int, list] = {}
    for row in valid_df.orderBy(F.xxhash64("vec_id")).limit(sample_size).collect():
        samples.setdefault(len(row.embedding), []).append(row.embedding)
    quantizer = Quantizer(
        seed, {dim: np.mean(rows, axis=0) for dim, rows in samples.items()}
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        codes, (scales, errors) = np.empty(len(batch), object), np.empty(
            (2, len(batch))
        )
        for dimension in np.unique(dimensions):
            idx = np.flatnonzero(dimensions == dimension)
            packed, scales[idx], errors[idx] = quantizer.encode(
                _to_matrix(batch["embedding"].take(idx))
            )
            codes[idx] = np.array([code.tobytes() for code in packed], object)
        return [*batch.columns, codes, scales, errors]

    embedding_type = valid_df.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, code binary, scale double, error double"
    return QuantizedIndex(
        quantizer, materialize(map_slices(valid_df, encode_batch, schema))
    )


def find_nearest_neighbours(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    tile_values: int = 1 << 20,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the double-precision inner product of the original vectors, with ties broken by the smaller id.
    ``confidence`` is the width of the error bound in standard errors: at 3, a true neighbour is
    missed at most about once in 700 times. Each side of a tile holds about ``tile_values`` vector
    components.

    Queries are filtered as in ``build_index``. Each is compared with all vectors of the same
    dimension, excluding those with its own id, and returns fewer than ``k`` rows if there are too
    few candidates. If either side has duplicate ids, each id pair keeps only its highest score.
    """
    quantizer = index.quantizer
    query_df = _filter_valid_vectors(queries)
    n_shards = _count_partitions(index.rows, tile_values)
    n_blocks = _count_partitions(query_df, tile_values)
    index_tiles = _with_tile_key(
        index.rows,
        shard=_hash_partition_id(n_shards),
        block=_explode_partition_ids(n_blocks),
    )
    query_tiles = _with_tile_key(
        query_df,
        shard=_explode_partition_ids(n_shards),
        block=_hash_partition_id(n_blocks),
    )

    def search(index_shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(quantizer, index_shard, block, k, confidence)

    hits = (
        index_tiles.groupBy(*_TILE_KEY)
        .cogroup(query_tiles.groupBy(*_TILE_KEY))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _count_partitions(vectors: DataFrame, tile_values: int) -> int:
    """Return the number of partitions needed to hold about ``tile_values`` values each.

    Every vector counts as at least 64 values, to account for its code and scalars.
    """
    n_values = vectors.agg(F.sum(F.greatest(F.size("embedding"), F.lit(64)))).first()[0]
    return math.ceil((n_values or 1) / tile_values)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _with_tile_key(df: DataFrame, shard: Column, block: Column) -> DataFrame:
    dimension = F.size("embedding").alias("dimension")
    return df.select("*", dimension, shard.alias("shard"), block.alias("block"))


def _search_tile(
    quantizer: Quantizer,
    index_shard: pa.Table,
    block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    if not index_shard.num_rows or not block.num_rows:
        return _HITS_SCHEMA.empty_table()
    ids = index_shard["vec_id"].to_numpy()
    vectors = _to_matrix(index_shard["embedding"])
    codes = np.frombuffer(b"".join(index_shard["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    scales = index_shard["scale"].to_numpy()
    margins = confidence * index_shard["error"].to_numpy()

    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"])
    unit_queries, norms = _normalise_vectors(queries)
    rotated = (unit_queries @ quantizer.rotation(queries.shape[1])).astype(np.float32)
    centroid_scores = queries @ quantizer.centre(queries.shape[1])

    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        products = rotated[start : start + _QUERY_BATCH_SIZE] @ signs.T
        for i, product in enumerate(products, start):
            upper_bounds = centroid_scores[i] + norms[i] * (product * scales + margins)
            hit_ids, scores = _rerank(
                query_ids[i], queries[i], ids, vectors, upper_bounds, k
            )
            hits.append((np.full(len(hit_ids), query_ids[i]), hit_ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def _rerank(
    query_id: int,
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and their exact scores.

    Scores a shortlist first, then every vector whose upper bound reaches the shortlist's k-th best
    score.
    """

    def exact_top_k(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = indices[ids[indices] != query_id]
        # Sum left to right so that identical vectors get identical scores in every tile.
        scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
        order = np.lexsort((ids[indices], -scores))
        first_per_id = np.sort(np.unique(ids[indices[order]], return_index=True)[1])
        top_k = order[first_per_id[:k]]
        return ids[indices[top_k]], scores[top_k]

    shortlist_size = min(_SHORTLIST_FACTOR * k, len(ids))
    shortlist = np.argpartition(upper_bounds, -shortlist_size)[-shortlist_size:]
    _, scores = exact_top_k(shortlist)
    is_candidate = upper_bounds >= (scores[-1] if len(scores) == k else -np.inf)
    is_candidate[shortlist] = True
    return exact_top_k(np.flatnonzero(is_candidate))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
