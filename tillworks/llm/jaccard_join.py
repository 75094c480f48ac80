"""Exact Jaccard self-join of word n-gram sets using vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. The
overlap of two sets is computed per fragment and then summed per pair. Candidate pairs are pruned
with prefix and position filters, which cause no false negatives. Identical sets are deduplicated
and processed as one. Results are exact except for collisions of 64-bit shingle and set hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.grouping import (
    broadcast_if_small,
    connected_components,
    skew_safe_left_join,
    with_group_min,
)
from tillworks.llm.shingles import find_shared_tokens, compute_shingle_profiles
from tillworks.operators.joins import two_sided_salted_join, salted_join
from tillworks.scratch import SaveFn, intermediates, materialize

_MIN_SETS_PER_FILE = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts match if the Jaccard similarity of their ``words``-word shingles is at least
    ``percent`` percent. The other fields only tune performance and never change the result.
    """

    words: int = 5
    percent: int = 75
    fragments: int = 8
    bucket_postings: int = 1_000_000

    def __post_init__(self) -> None:
        if not (self.words >= 1 and 0 < self.percent <= 100 and self.fragments >= 1):
            raise ValueError("need words >= 1, 0 < percent <= 100 and fragments >= 1")


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, which is the
    smallest ``doc_id`` in the component, including the row's own. A text that is null or has no
    words has no shingles and matches nothing. Rows that share an id are compared by their own
    texts. A row with a null id is matched as usual but never supplies the component id.

    The cost of a near-duplicate group is linear in its size rather than quadratic: each set is
    first compared with one hub per prefix token, and then only with sets in other components.
    """
    profiles = materialize(compute_shingle_profiles(docs, config.words))
    with intermediates(docs.sparkSession) as save:
        join = _FragmentJoin(docs, profiles, config, save)
        hub_components = connected_components(
            join.links(join.pairs_with_hubs()).select("a", "b"), join.save
        )
        cross_component_edges = join.links(join.pairs_across(hub_components)).select(
            "a", "b"
        )
        components = connected_components(
            hub_components.union(cross_component_edges), join.save
        )
        with_roots = save(
            _with_component_root(
                profiles.filter("n_shingles > 0"), components, "doc_id"
            )
        )
        with_min_ids = with_group_min(
            with_roots, "root", F.col("doc_id"), "doc_id", save
        )
        assignments = materialize(
            with_min_ids.selectExpr("doc_id", "n_shingles", "least AS component_id")
        )
    return assignments.union(
        profiles.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    Pairs have the set ids ``a`` and ``b``, ``overlap`` and ``jaccard``. The mapping has ``doc_id``,
    ``set_id`` and ``n_shingles``. The number of pairs is quadratic in the size of a near-duplicate
    group, so prefer ``group_near_duplicates`` when only the groups are needed.
    """
    profiles = materialize(compute_shingle_profiles(docs, config.words))
    with intermediates(docs.sparkSession) as save:
        join = _FragmentJoin(docs, profiles, config, save)
        empty_components = profiles.selectExpr(
            "set_id AS node", "set_id AS root"
        ).limit(0)
        return materialize(join.links(join.pairs_across(empty_components))), profiles


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Rows with a null id are kept. Rows that share an id are kept if that id is the smallest in any
    of their groups, and are then deduplicated by text.
    """
    grouped_by_id = (
        group_near_duplicates(docs, config).dropna(subset="doc_id").groupBy("doc_id")
    )
    is_duplicate = (F.max("component_id") < F.col("doc_id")).alias("is_follower")
    affected_ids = materialize(
        grouped_by_id.agg(is_duplicate, F.count("*").alias("n")).filter(
            "is_follower OR n > 1"
        )
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(ids.select("doc_id"), row_bytes=16)
        return docs.join(keys, "doc_id", how).select(
            *(f"`{name}`" for name in docs.columns)
        )

    unaffected_docs = filter_docs_by_id(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("NOT is_follower")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_docs_by_id(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


class _FragmentJoin:
    """Generates and verifies candidate pairs among sets with enough shared shingles to match."""

    def __init__(
        self,
        docs: DataFrame,
        profiles: DataFrame,
        config: SimilarityConfig,
        save: SaveFn,
    ) -> None:
        self._percent, self._write = config.percent, save
        n_postings = profiles.agg(F.sum("n_shingles")).first()[0] or 0
        set_sizes = profiles.groupBy("set_id").agg(F.max("n_shingles").alias("size"))
        with intermediates(docs.sparkSession) as save_temp:
            self._sets = save(
                find_shared_tokens(
                    docs, config.words, n_postings, config.bucket_postings, save_temp
                )
                .join(set_sizes, "set_id")
                .filter(
                    100 * F.size("tokens").cast("long") >= self._percent * F.col("size")
                )
            )
        self._pivots = _pivots(self._sets, config.fragments)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._max_files = max(parallelism, self._sets.count() // _MIN_SETS_PER_FILE)

    def save(self, df: DataFrame) -> DataFrame:
        """Save an intermediate table, coalescing to avoid small files when there are few sets."""
        return self._write(df.coalesce(self._max_files))

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with the hub of each of its prefix tokens.

        A token's hub is the set with the largest ``reach - size``.
        """
        hub_candidate = F.struct(
            (F.col("size") - F.col("reach")).alias("lack"), "set_id", "size", "reach"
        )
        return (
            with_group_min(
                self._prefixes(self._sets), "token", hub_candidate, "set_id", self.save
            )
            .withColumnRenamed("least", "hub")
            .filter("set_id != hub.set_id AND size <= hub.reach AND hub.size <= reach")
            .selectExpr("set_id AS a", "hub.set_id AS b")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        The smaller set of a pair must satisfy ``size <= reach``. Each prefix token is first checked
        against a per-component summary of such sets, and is joined to the component's individual
        sets only if it passes. Either side of that join may be skewed by a very large component.
        """
        prefixes = self.save(
            self._prefixes(_with_component_root(self._sets, components, "set_id"))
        )
        smaller_side = prefixes.filter("size <= reach").selectExpr(
            "token",
            "root AS b_root",
            "set_id AS b",
            "size AS b_size",
            "reach AS b_reach",
        )
        summaries = smaller_side.groupBy("token", "b_root").agg(
            F.min("b_size").alias("b_size"), F.max("b_reach").alias("b_reach")
        )
        size_filter = "b_size <= least(size, reach) AND size <= b_reach"
        join_key = F.xxhash64("token", "b_root").alias("meeting")
        filtered_prefixes = self.save(
            salted_join(prefixes, summaries, "token", "set_id", "inner")
            .filter(f"root != b_root AND {size_filter}")
            .select(join_key, "set_id", "size", "reach")
        )
        members = smaller_side.select(join_key, "b", "b_size", "b_reach")
        return (
            two_sided_salted_join(filtered_prefixes, members, "meeting", "set_id", "b")
            .filter(f"{size_filter} AND (b_size < size OR b < set_id)")
            .selectExpr("set_id AS a", "b")
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, summing their per-fragment overlaps.

        A single set, such as a hub, may appear in a large share of pairs, so both joins are salted.
        """
        pairs = self.save(candidates.distinct())
        a_sets, b_sets = (self._sets.withColumnRenamed("set_id", side) for side in "ab")
        a_segments = self._segments(salted_join(pairs, a_sets, "a", "b", "inner"), "a")
        b_segments = self._segments(b_sets, "b")
        same_fragment = F.col("a_fragment") == F.col("b_fragment")
        partial_overlap = F.size(F.array_intersect("a_segment", "b_segment"))
        return (
            salted_join(
                a_segments,
                b_segments,
                "b",
                "a",
                "inner",
                same_fragment,
                sample_from=pairs,
            )
            .groupBy("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"))
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(f"100 * overlap >= {self._percent} * (sizes - overlap)")
            .selectExpr("a", "b", "overlap", "overlap / (sizes - overlap) AS jaccard")
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Explode each set into its prefix tokens, which could be the first shared with a match.

        The overlap is bounded by the number of tokens from that position on, which gives ``reach``:
        the size of the largest set that could still match.
        """
        percent = self._percent
        prefix_expr = (
            f"slice(tokens, 1, int(size(tokens) - ({percent} * size + 99) div 100 + 1))"
        )
        reach_expr = f"({100 + percent} * bigint(n_tokens - at) - {percent} * size) div {percent}"
        other_cols = [name for name in sets.columns if name != "tokens"]
        return (
            sets.selectExpr(
                *other_cols, "size(tokens) AS n_tokens", f"{prefix_expr} AS prefix"
            )
            .selectExpr(*other_cols, "n_tokens", "posexplode(prefix) AS (at, token)")
            .selectExpr(*other_cols, "token", f"{reach_expr} AS reach")
        )

    def _segments(self, sets: DataFrame, side: str) -> DataFrame:
        """Explode each set into one row per non-empty fragment, prefixing columns with ``side``."""

        def tokens_in_range(bounds: Column) -> Column:
            return F.filter(
                "tokens", lambda token: (token >= bounds[0]) & (token < bounds[1])
            )

        fragment_bounds = F.lit(
            [list(bounds) for bounds in zip(self._pivots, self._pivots[1:])]
        )
        segments = F.posexplode(F.transform(fragment_bounds, tokens_in_range))
        return sets.select(
            *(name for name in sets.columns if name not in self._sets.columns),
            F.col("size").alias(f"{side}_size"),
            segments.alias(f"{side}_fragment", f"{side}_segment"),
        ).filter(F.size(f"{side}_segment") > 0)


def _pivots(sets: DataFrame, n_fragments: int) -> list[int]:
    """Compute token boundaries that give balanced fragments, sampling one token from each set."""
    sampled_token = F.col("tokens")[F.pmod("set_id", F.size("tokens")).cast("int")]
    probabilities = [i / n_fragments for i in range(n_fragments)]
    quantiles = (
        sets.agg(F.percentile_approx(sampled_token, probabilities)).first()[0] or []
    )
    return sorted({0, *quantiles[1:], 2**63 - 1})


def _with_component_root(
    sets: DataFrame, components: DataFrame, salt_col: str
) -> DataFrame:
    joined = skew_safe_left_join(
        sets, components.withColumnRenamed("node", "set_id"), "set_id", salt_col
    )
    return joined.withColumn("root", F.coalesce("root", "set_id"))
