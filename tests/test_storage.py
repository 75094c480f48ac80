from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tests.support.plans import configured, files_by_partition
from tillworks.scratch import intermediates, materialize, new_scratch_path
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.store import TableLayout, TableStore

BY_DAY = TableLayout("day")
INITIAL_ROWS = [("a", 1, 10), ("b", 2, 20), ("c", 2, 30), ("d", 3, 40)]


@pytest.fixture
def frame(spark):
    def make_df(*values: tuple):
        return spark.sql(
            f"select * from values {', '.join(map(str, values))} as t(id, day, n)"
        )

    return make_df


@pytest.fixture
def table(store, frame) -> IncrementalTable:
    table = IncrementalTable(store, "facts", BY_DAY)
    table.upsert(frame(*INITIAL_ROWS), ["id"])
    return table


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_intermediates_are_deleted_on_context_exit(spark):
    with intermediates(spark) as save:
        (file,) = save(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, store, frame):
    store.replace("facts", frame(*INITIAL_ROWS), BY_DAY)
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        store.replace("facts", frame(("z", 9, 0)), BY_DAY)
    assert rows(store.read("facts")) == [("z", 9, 0)]


def test_failed_replace_preserves_existing_table(store, frame):
    store.replace("facts", frame(*INITIAL_ROWS), BY_DAY)
    failing_df = store.read("facts").filter(
        F.assert_true(F.col("n") < 40, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.replace("facts", failing_df, BY_DAY)
    assert rows(store.read("facts")) == INITIAL_ROWS


def test_table_stays_consistent_after_interrupted_replace(
    spark, store, table, frame, break_off
):
    break_off(
        TableStore,
        "_write",
        when=lambda _, location, *__: location == store.path("facts"),
    )
    with pytest.raises(OSError):
        table.replace(frame(("y", 1, 0), ("z", 9, 0)))
    # Simulate the worst-case crash: the old files are deleted but the new ones are not yet written.
    for file in filter(Path.is_file, list(Path(store.path("facts")).rglob("*"))):
        file.unlink()
    assert rows(store.read("facts"), "id") == [("y",), ("z",)]
    table.upsert(frame(("x", 1, 0)), ["id"])
    assert rows(spark.read.parquet(store.path("facts")), "id") == [
        ("x",),
        ("y",),
        ("z",),
    ]


def test_upsert_appends_new_keys_without_rewriting_files(table, frame):
    files_before = files_by_partition(table.store.path("facts"))
    table.upsert(frame(("e", 2, 50)), ["id"])
    assert files_before["2"] < files_by_partition(table.store.path("facts"))["2"]
    assert rows(table.read()) == [*INITIAL_ROWS, ("e", 2, 50)]


def test_empty_partitioned_table_preserves_schema(store, frame):
    assert not store.exists("facts")
    store.replace("facts", frame(*INITIAL_ROWS).limit(0), BY_DAY)
    assert store.exists("facts")
    assert store.read("facts").dtypes == [
        ("id", "string"),
        ("day", "int"),
        ("n", "int"),
    ]


def test_append_does_not_commit_leftover_files_from_killed_job(store, frame):
    stale_task_dir = (
        f"{store.path('facts')}/_temporary/0/task_202501010000_0001_m_000000"
    )
    frame(*INITIAL_ROWS).write.parquet(stale_task_dir)
    store.append("facts", frame(*INITIAL_ROWS))
    assert rows(store.read("facts")) == INITIAL_ROWS


def test_upsert_moves_keys_and_rewrites_only_affected_partitions(table, frame):
    files_before = files_by_partition(table.store.path("facts"))
    table.upsert(frame(("a", 4, 11), ("b", 2, 21), ("e", 4, 50)), ["id"])
    assert rows(table.read()) == [
        ("a", 4, 11),
        ("b", 2, 21),
        ("c", 2, 30),
        ("d", 3, 40),
        ("e", 4, 50),
    ]
    assert files_by_partition(table.store.path("facts"))["3"] == files_before["3"]
    assert not list(Path(table.store.folder, "_pending").iterdir())


def test_upsert_keeps_preferred_row_and_applies_deletes(table, frame):
    updates_df = frame(("a", 4, 9), ("b", 4, 21), ("d", 3, 99))
    table.upsert(
        updates_df, ["id"], prefer=[F.desc("n")], delete_where=F.col("n") == 99
    )
    assert rows(table.read()) == [("a", 1, 10), ("b", 4, 21), ("c", 2, 30)]


def test_next_writer_completes_interrupted_partition_swap(table, frame, break_off):
    break_off(TableStore, "replace_partitions")
    with pytest.raises(OSError):
        table.upsert(frame(("a", 2, 11), ("b", 5, 21)), ["id"])
    # Simulate the worst-case crash: a partition is cleared but its new files are not yet written.
    for file in Path(table.store.path("facts"), "day=2").iterdir():
        file.unlink()

    recovered_df = IncrementalTable(table.store, "facts", BY_DAY).open()
    assert rows(recovered_df) == [("a", 2, 11), ("b", 5, 21), *INITIAL_ROWS[2:]]


def test_failure_before_commit_leaves_table_unchanged(table, frame, break_off):
    break_off(IncrementalTable, "_commit")
    with pytest.raises(OSError):
        table.upsert(frame(("a", 2, 11)), ["id"])
    assert rows(table.open()) == INITIAL_ROWS


def test_schema_evolution_does_not_rewrite_existing_partitions(table, frame):
    files_before = files_by_partition(table.store.path("facts"))
    table.upsert(frame(("e", 4, 50)).withColumnRenamed("n", "m"), ["id"])
    assert table.read().columns == ["id", "day", "m"]
    assert rows(table.read(), "m") == [(None,)] * 4 + [(50,)]
    assert files_before.items() <= files_by_partition(table.store.path("facts")).items()

    table.upsert(frame(("f", 5, 60)), ["id"])
    assert rows(table.read(), "n") == [(None,)] * 5 + [(60,)]
