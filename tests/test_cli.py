from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.compare import rows
from tests.support.raw_data import parse_ts
from tillworks import Warehouse
from tillworks.cli import main
from tillworks.queries import get_queries_by_name
from tillworks.sources.store import TableStore


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_queries_by_name())


def test_query_writes_output_as_of_given_date(spark, raw, tmp_path):
    raw.add("raw_customers", {"id": "c1"})
    raw.add(
        "raw_orders",
        {"id": "o1", "customer": "c1", "ordered_at": parse_ts("2025-01-01 23:00")},
    )
    output_path = str(tmp_path / "profiles")
    options = ["--as-of", "2025-01-11", "--output", output_path]
    assert main(["query", "customer_360", raw.dir, *options]) == 0
    assert rows(spark.read.parquet(output_path), "days_since_last_order") == [(10,)]


def test_seed_loads_csv_as_staged_source_and_records_rejects(
    spark, raw, tmp_path, capsys
):
    seed_path = tmp_path / "rewards.csv"
    seed_path.write_text(
        "id,name,points_cost,reward_type\r\n007,Mug,250,free_item\r\n008,Cap,many,\r\n"
    )
    assert main(["seed", "raw_rewards", str(seed_path), raw.dir]) == 0
    assert "1 lines loaded, 1 rejected" in capsys.readouterr().out
    assert rows(Warehouse(spark, raw.dir).stg.rewards) == [
        ("007", "Mug", 250, "free_item", None)
    ]
    rejects_df = TableStore(spark, raw.dir).read("raw_rewards_rejects")
    assert rows(rejects_df) == [
        (f"file:{seed_path}", "008,Cap,many,", "invalid points_cost")
    ]


def test_append_json_to_raw_table_is_idempotent(spark, raw, tmp_path, capsys):
    json_path = tmp_path / "tags.json"
    # The second line is deliberately truncated.
    json_path.write_text('{"sku": "p1", "tag": "new"}\n{"sku": "p2", "ta\n')
    for _ in range(2):
        assert main(["append", "raw_product_tags", str(json_path), raw.dir]) == 0
        assert "1 lines rejected" in capsys.readouterr().out
    json_path.write_text('{"sku": "p3", "tag": "new"}\n')
    assert main(["append", "raw_product_tags", str(json_path), raw.dir]) == 0
    assert rows(Warehouse(spark, raw.dir).stg.product_tags, "product_id") == [
        ("p1",),
        ("p3",),
    ]


def test_failing_check_fails_ci_run_without_writing_to_production(spark, raw, tmp_path):
    raw.add("raw_items", *[{"id": "twice", "order_id": "o1"}] * 2)
    production_dir = tmp_path / "live"
    assert (
        main(["run", raw.dir, str(production_dir), "--step", "test", "--target", "ci"])
        == 1
    )
    assert Path(f"{production_dir}_ci", "data_test_run.parquet").exists()
    assert not production_dir.exists()


def test_query_exits_with_1_only_if_checks_fail(spark, raw):
    assert main(["query", "data_test_run", raw.dir]) == 0
    raw.add("raw_items", *[{"id": "twice", "order_id": "o1"}] * 2)
    assert main(["query", "data_test_run", raw.dir]) == 1


def test_query_rejects_unsupported_option(spark, raw, tmp_path):
    with pytest.raises(SystemExit, match="sampled_trial_build takes no warehouse-dir"):
        main(
            ["query", "sampled_trial_build", raw.dir, "--warehouse-dir", str(tmp_path)]
        )


def test_check_lists_failing_rows(spark, raw, store, capsys):
    raw.add("raw_orders", {"id": "o1"})
    raw.add(
        "raw_items",
        {"id": "sound", "order_id": "o1"},
        {"id": "stray", "order_id": "gone"},
    )
    check_name = "stg_order_items.order_id.relationship"
    assert main(["check", raw.dir, store.folder, "--rows-of", check_name]) == 0
    stdout = capsys.readouterr().out
    assert "stray" in stdout and "sound" not in stdout


def test_increment_loads_late_events_into_table_queryable_with_sql(
    spark, raw, store, tmp_path
):
    def add_event(event_id: str, event_date: str, event_type: str = "search") -> None:
        timestamps = {
            "occurred_at": parse_ts(event_date),
            "loaded_at": parse_ts(event_date),
        }
        raw.add(
            "raw_web_events",
            {
                "id": event_id,
                "session_id": "s1",
                "event_type": event_type,
                **timestamps,
            },
        )

    add_event("e1", "2025-03-05")
    assert main(["increment", raw.dir, store.folder]) == 0
    add_event("late", "2025-03-04", event_type="unheard of")
    assert main(["increment", raw.dir, store.folder, "--lookback", "2"]) == 1
    output_path = str(tmp_path / "events")
    main(
        [
            "sql",
            raw.dir,
            store.folder,
            "select event_id from fct_web_event",
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path)) == [("e1",), ("late",)]
