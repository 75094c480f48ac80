"""Temperature-based source mixing, using only built-in Spark expressions.

A source's weight is its share of all tokens raised to an exponent and then normalised. An exponent
of 1 keeps the original distribution, and 0 weights all sources equally. Sources are never collected
to the driver, so this scales to a large number of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillworks.llm.grouping import ROW_KEY, skew_safe_left_join, row_key
from tillworks.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Constraints on a source mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform
    weights; the largest exponent that satisfies it is used. ``max_epochs`` caps how often a source
    is repeated, and takes precedence if the two conflict. ``budget`` is the size of the mixture as
    a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError("need 0 <= entropy <= 1 and 0 < budget <= max_epochs")


def mix_sources(docs: DataFrame, recipe: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the sampling schedule, with one row for each time a row of ``docs`` is sampled.

    Each source's documents are hashed into blocks. Each ``epoch`` reads the blocks in a new
    permutation until the source's token ``budget`` is used up; the document that crosses the budget
    is the last one included. ``token_offset`` is a sample's offset in that stream, and sorting by
    ``position`` (0 to 1) interleaves the sources according to their ``weight``. The output also has
    ``doc_id``, ``source``, ``n_tokens``, ``block`` and ``exponent``. The result does not depend on
    how the input is partitioned.

    The token count is the word count plus one end-of-text token, so a null or empty text has one
    token. A null source is treated as its own source. Duplicate rows and rows with a null id are
    sampled like any others.
    """
    return _schedule_samples(docs, recipe).drop(*ROW_KEY)


def mixed_documents(
    docs: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows of ``docs`` with all columns, once for each time ``mix_sources`` samples them."""
    sample_counts = (
        _schedule_samples(docs, recipe)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("draws"))
    )
    keyed_docs = docs.select(
        *row_key("doc_id", "text", "source"), F.struct("*").alias("row")
    )
    # Duplicate rows share one sample count. The filter also runs before the shuffle, avoiding skew.
    row_num = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_id"))
    deduplicated = (
        keyed_docs.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(sample_counts, ROW_KEY)
    )
    return deduplicated.select("row", F.explode(F.sequence(F.lit(1), "draws"))).select(
        "row.*"
    )


def compute_source_weights(
    source_totals: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a table of ``source_tokens`` per source."""
    max_exponent, _ = _bisect_exponent(
        source_totals, lambda stats: stats.entropy < recipe.entropy - _FLOAT_TOLERANCE
    )
    epoch_limit = recipe.max_epochs / recipe.budget + _FLOAT_TOLERANCE
    _, min_exponent = _bisect_exponent(
        source_totals, lambda stats: stats.epochs <= epoch_limit
    )
    exponent = max(max_exponent, min_exponent)

    raw_weight = F.pow("source_tokens", F.lit(exponent))
    total_weight, total_tokens = source_totals.agg(
        F.sum(raw_weight), F.sum("source_tokens")
    ).first()
    weight = raw_weight / (total_weight or 1.0)
    budget = F.round(weight * (recipe.budget * (total_tokens or 0))).cast("long")
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": F.round(weight, 12), "budget": budget}
    )


def _bisect_exponent(
    source_totals: DataFrame, predicate: Callable[[Row], bool]
) -> tuple[float, float]:
    """Bisect [0, 1] and return the bounds around the exponent at which ``predicate`` becomes true.

    Each Spark job evaluates every midpoint that the next few bisection steps could need.
    """
    low, high, n_intervals = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        stats = _evaluate_exponents(
            source_totals,
            [low + (high - low) * i / n_intervals for i in range(n_intervals + 1)],
        )
        if not stats or not predicate(stats[high]):
            return high, high
        if predicate(stats[low]):
            return low, low
        for _ in range(_BISECTION_STEPS_PER_JOB):
            mid = (low + high) / 2
            low, high = (low, mid) if predicate(stats[mid]) else (mid, high)
    return low, high


def _evaluate_exponents(
    source_totals: DataFrame, exponents: list[float]
) -> dict[float, Row]:
    """Return each exponent's normalised entropy and the smallest source's epochs at a budget of 1."""
    tokens = F.col("source_tokens")
    raw_weight = F.pow(tokens, "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    stats = (
        source_totals.select(tokens, F.explode(F.lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.coalesce(F.try_divide(entropy, F.log(F.count("*"))), F.lit(1.0)).alias(
                "entropy"
            ),
            (F.max(raw_weight / tokens) * F.sum(tokens) / F.sum(raw_weight)).alias(
                "epochs"
            ),
        )
    )
    return {row.exponent: row for row in stats.collect()}


def _schedule_samples(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    n_tokens = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
        + 1
    )
    token_counts = materialize(
        docs.select(
            *row_key("doc_id", "text", "source"),
            F.col("doc_id").cast("long"),
            "source",
            F.xxhash64("source").alias("source_key"),
            n_tokens.alias("n_tokens"),
        )
    )
    # Use sqrt(document count) blocks per source to keep the partitions of both windows below small.
    source_totals = materialize(
        token_counts.groupBy("source_key").agg(
            F.sum("n_tokens").alias("source_tokens"),
            F.ceil(F.sqrt(F.count("*"))).alias("n_blocks"),
        )
    )
    weighted_docs = skew_safe_left_join(
        token_counts,
        compute_source_weights(source_totals, recipe),
        "source_key",
        "row_hash",
    )
    seeded_hash = F.xxhash64(F.lit(recipe.seed), *ROW_KEY)
    docs_with_blocks = weighted_docs.withColumn(
        "block", F.pmod(seeded_hash, F.col("n_blocks"))
    )

    block_window = Window.partitionBy("source_key", "block").orderBy(
        seeded_hash, *ROW_KEY
    )
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs_with_blocks.withColumn(
            "tokens_before", cumulative_tokens - F.col("n_tokens")
        )
        .join(
            _compute_block_offsets(docs_with_blocks, recipe.seed),
            ["source_key", "block"],
        )
        .withColumn("token_offset", F.col("block_offset") + F.col("tokens_before"))
        .filter("token_offset < budget")
        .withColumn("position", F.col("token_offset") / F.col("budget"))
        .select(
            *[
                *ROW_KEY,
                "doc_id",
                "source",
                "n_tokens",
                "epoch",
                "block",
                "token_offset",
            ],
            *["position", "weight", "budget", "exponent"],
        )
    )


def _compute_block_offsets(docs_with_blocks: DataFrame, seed: int) -> DataFrame:
    """Compute each block's start offset in its source's token stream, for every budgeted epoch."""
    epochs = F.sequence(F.lit(0), F.expr("int((budget - 1) div source_tokens)"))
    blocks = (
        docs_with_blocks.filter("budget > 0")
        .groupBy("source_key", "block", "source_tokens", "budget")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(epochs))
    )
    seeded_hash = F.xxhash64(F.lit(seed), "source_key", "epoch", "block")
    epoch_window = Window.partitionBy("source_key", "epoch").orderBy(
        seeded_hash, "block"
    )
    tokens_before = F.sum("block_tokens").over(epoch_window) - F.col("block_tokens")
    offset = F.col("epoch") * F.col("source_tokens") + tokens_before
    return blocks.select("source_key", "block", "epoch", offset.alias("block_offset"))
