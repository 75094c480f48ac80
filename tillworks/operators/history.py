"""Slowly changing dimensions (SCD Type 2): one row per entity version, with a validity interval."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXTRACTED_AT = "extracted_at"


@dataclass(frozen=True)
class VersioningSpec:
    """Rules that determine when an extracted row creates a new version.

    Attributes:
        keys: The columns that identify the entity.
        version_time: The version timestamp column. Its value must be later than the current
            version's; rows where it is null are skipped.
        watched: Optional change detection columns. If given, at least one must also differ from
            the current version. The comparison is null-safe.
    """

    keys: tuple[str, ...]
    version_time: str = EXTRACTED_AT
    watched: tuple[str, ...] = ()


def merge_versions(
    current_versions: DataFrame | None, extracts: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Merge extracts into the current versions of an SCD Type 2 table, in ``extracted_at`` order.

    Returns the existing versions, closed if superseded, plus any new ones, with ``valid_from``,
    ``valid_to`` and ``is_current``. Entities missing from an extract stay current, and the merge
    is idempotent. Pass ``None`` as ``current_versions`` for the initial load.

    Any number of extracts is merged in a single shuffle, with the same result as merging them
    sequentially. Each entity has at most one row per extract, so there are no hot keys.
    """
    candidates = extracts.withColumns(
        {"valid_from": F.col(spec.version_time), "_is_stored": F.lit(False)}
    ).filter(F.col("valid_from").isNotNull())
    if current_versions is not None:
        stored = current_versions.withColumn("_is_stored", F.lit(True))
        candidates = candidates.unionByName(stored.select(*candidates.columns))

    window = Window.partitionBy(*spec.keys).orderBy(F.desc("_is_stored"), EXTRACTED_AT)
    prev_valid_from = F.max("valid_from").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.coalesce(F.col("valid_from") > prev_valid_from, F.lit(True))
    versions = candidates.withColumn("_opens", is_newer).filter("_opens")
    if spec.watched:
        watched_values = F.struct(*spec.watched)
        has_changed = ~watched_values.eqNullSafe(F.lag(watched_values).over(window))
        versions = versions.withColumn("_opens", has_changed).filter("_opens")
    history = versions.withColumn("valid_to", F.lead("valid_from").over(window))
    return history.withColumn("is_current", F.isnull("valid_to")).drop(
        "_is_stored", "_opens"
    )
