"""Evaluate any number of checks with one scan per table and a single shuffle.

Each row emits the values that its table's checks observe. Map-side partial aggregation counts equal
values before the shuffle, which avoids skew from hot keys. A duplicate key then has a count above
one, and an orphaned foreign key has a parent count of zero. Values are shuffled as fixed-size hash
digests, regardless of their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.digests import DIGEST_COLUMNS, compute_digest
from tillworks.operators.joins import bloom_semi_join
from tillworks.operators.summaries import union_all
from tillworks.quality.checks import (
    Check,
    Relationship,
    TableResolver,
    Unique,
    cast_to_string,
    group_checks,
)
from tillworks.scratch import SaveFn, materialize

# Counters per value in a counter group (the ``tally`` column): slot 0 counts a key, and the other
# slots count foreign key references to it.
_NUM_COUNTERS = 4


def count_failures(
    resolve_table: TableResolver, checks: Sequence[Check], by_row: bool, save: SaveFn
) -> dict[str, int]:
    """Return failure counts by check name, omitting checks with no failures.

    Key and value checks count distinct values unless ``by_row`` is set. Other checks count rows.
    """
    failing_values_df = save(find_failing_values(resolve_table, checks))
    counts = (
        failing_values_df.groupBy("check")
        .agg(F.sum("row_count"), F.count("*"))
        .collect()
    )
    failure_counts = {
        checks[index].name: (
            row_count if by_row or checks[index].counts_rows else value_count
        )
        for index, row_count, value_count in counts
    }
    # Orphan rows can only be duplicates if they share a missing key, so only those checks need a
    # second pass to deduplicate them.
    recount_indices = [
        index
        for index, row_count, value_count in counts
        if isinstance(checks[index], Relationship)
        and checks[index].row_id
        and row_count > value_count
    ]
    if recount_indices and not by_row:
        orphans_df = _find_orphan_rows(
            resolve_table, checks, recount_indices, failing_values_df
        )
        failure_counts |= dict(orphans_df.groupBy("check_name").count().collect())
    return failure_counts


def find_orphans(
    resolve_table: TableResolver, checks: Sequence[Relationship]
) -> DataFrame:
    """Return ``check_name``, ``row_id``, ``missing_key`` and ``row_count`` for each orphan row.

    Missing keys are first identified among the distinct keys, to avoid shuffling valid rows.
    """
    missing_keys_df = materialize(find_failing_values(resolve_table, checks))
    return _find_orphan_rows(resolve_table, checks, range(len(checks)), missing_keys_df)


def find_failing_values(
    resolve_table: TableResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return the ``check`` index, ``DIGEST_COLUMNS`` and ``row_count`` of each failing value."""
    exprs_by_table, check_index_by_counter = _assign_counters(checks)
    slot = F.col("number") % _NUM_COUNTERS
    counts_df = (
        union_all(
            _build_observations(resolve_table(table), exprs)
            for table, exprs in exprs_by_table.items()
        )
        .groupBy((F.col("number") - slot).alias("tally"), *DIGEST_COLUMNS)
        .agg(
            F.array(*(F.count_if(slot == n) for n in range(_NUM_COUNTERS))).alias(
                "counts"
            )
        )
    )

    def lookup_by_counter(mapping: dict[int, int]) -> Column:
        literals = (
            str(mapping.get(n, "null")) for n in range(max(check_index_by_counter) + 1)
        )
        return F.expr(f"get(array({', '.join(literals)}), tally + place)")

    max_allowed = lookup_by_counter(
        {
            n: int(isinstance(checks[i], Unique))
            for n, i in check_index_by_counter.items()
        }
    )
    return (
        counts_df.select("*", F.posexplode("counts").alias("place", "row_count"))
        .filter(
            (F.col("row_count") > max_allowed) & F.expr("place = 0 or counts[0] = 0")
        )
        .select(
            lookup_by_counter(check_index_by_counter).alias("check"),
            *DIGEST_COLUMNS,
            "row_count",
        )
    )


def _assign_counters(
    checks: Sequence[Check],
) -> tuple[dict[str, dict[int, Column]], dict[int, int]]:
    """Return each table's value expressions by counter, and the check index for each counter.

    Relationship checks share the counter group of the parent key's uniqueness check. If there is
    no such group, or it is full, a new group is allocated with the parent's keys in slot 0.
    """
    exprs_by_table: dict[str, dict[int, Column]] = defaultdict(dict)
    check_index_by_counter = {}
    last_counter_by_key = {}
    group_offsets = count(0, _NUM_COUNTERS)
    for index, check in sorted(
        enumerate(checks), key=lambda item: isinstance(item[1], Relationship)
    ):
        if isinstance(check, Relationship):
            counter = last_counter_by_key.get(check.target, -1) + 1
            if counter % _NUM_COUNTERS == 0:
                counter = next(group_offsets) + 1
                exprs_by_table[check.parent][counter - 1] = cast_to_string(
                    check.target[1]
                )
            last_counter_by_key[check.target] = counter
        else:
            counter = next(group_offsets)
            if isinstance(check, Unique):
                last_counter_by_key[(check.table, *check.columns)] = counter
        exprs_by_table[check.table][counter], check_index_by_counter[counter] = (
            check.observed(),
            index,
        )
    return exprs_by_table, check_index_by_counter


def _build_observations(
    df: DataFrame, exprs: dict[int, Column], *extra_columns: Column
) -> DataFrame:
    structs = (
        F.struct(F.lit(n).alias("number"), expr.alias("value"))
        for n, expr in exprs.items()
    )
    observations_df = df.select(F.inline(F.array(*structs)), *extra_columns).dropna(
        subset="value"
    )
    return observations_df.select("*", *compute_digest("value"))


def _find_orphan_rows(
    resolve_table: TableResolver,
    checks: Sequence[Check],
    check_indices: Sequence[int],
    missing_keys_df: DataFrame,
) -> DataFrame:
    index_by_name = {checks[index].name: index for index in check_indices}
    checks_by_table = group_checks(
        (checks[index] for index in check_indices), lambda c: (c.table, c.row_id)
    )
    foreign_keys_df = union_all(
        _build_observations(
            resolve_table(table),
            {index_by_name[c.name]: c.observed() for c in table_checks},
            table_checks[0].identity(),
        )
        for (table, _), table_checks in checks_by_table.items()
    ).withColumnRenamed("number", "check")
    check_name = F.lit([check.name for check in checks])[F.col("check")]
    return (
        bloom_semi_join(
            foreign_keys_df,
            missing_keys_df.filter(_is_check_in(set(check_indices))),
            ["check", *DIGEST_COLUMNS],
        )
        .groupBy(
            check_name.alias("check_name"),
            "row_id",
            F.col("value").alias("missing_key"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def _is_check_in(check_indices: set[int]) -> Column:
    return F.expr(f"`check` in ({', '.join(map(str, [-1, *sorted(check_indices)]))})")
