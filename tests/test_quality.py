from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_by_key, rows
from tests.support.raw_data import parse_ts
from tillworks.models.observability import get_result_trends
from tillworks.quality import violations
from tillworks.quality.checks import (
    WARN,
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    ExpressionCheck,
    Unique,
)
from tillworks.quality.report import (
    HISTORY_TABLE,
    build_quality_report,
    read_recorded_results,
)
from tillworks.queries import quality

SUITE = (
    NotNull("filled", "children", "parent_id"),
    ExpressionCheck("small", "children", "n < 9", severity=WARN),
    InRange("positive", "children", "n", lowest=0),
    AcceptedValues("known_word", "children", "parent_id", ("p",)),
    Unique("once", "children", ("parent_id",)),
    Unique("triple_once", "children", ("id", "parent_id", "n")),
    Relationship("every_row_known", "children", "parent_id", "parents", is_strict=True),
    Unique("parent_once", "parents", ("parent_id",)),
    NotNull("undelivered", "children", "note", needs=("note",)),
    Relationship("has_parent", "children", "parent_id", "parents", row_id="id"),
)


@pytest.fixture
def tables(spark):
    children = spark.sql("""
        select * from values
            ('a', 'p', 1), ('b', 'P', 9), ('b', 'P', 9), ('c', '', null), ('d', null, 5),
            ('e', null, 5)
        as t(id, parent_id, n)
    """)
    parents = spark.sql("select explode(array('p', 'p', null)) as parent_id")
    return {"children": children, "parents": parents}


def test_each_check_type_returns_violations(tables):
    children = tables["children"]
    parents = tables["parents"]
    assert rows(violations.check_not_null(children, "parent_id"), "id") == [
        ("d",),
        ("e",),
    ]
    assert rows(violations.check_expression(children, F.col("n") > 1), "id") == [("a",)]
    assert rows(violations.check_accepted_range(children, "n", highest=5), "n") == [
        (9,),
        (9,),
    ]
    assert rows(violations.check_accepted_values(children, "parent_id", "p")) == [
        ("", 1),
        ("P", 2),
    ]
    assert rows(violations.check_unique(children, "parent_id")) == [("P", 2)]
    assert rows(violations.check_unique_combination(children, ["parent_id", "n"])) == [
        (None, 5, 2),
        ("P", 9, 2),
    ]
    orphans = violations.check_relationships(
        children, "parent_id", parents, "parent_id"
    )
    assert rows(orphans, "id") == [("b",), ("b",), ("c",)]


def test_suite_reports_failure_count_and_status_per_check(spark, tables):
    report = build_quality_report(spark, tables.get, SUITE)
    assert collect_by_key(report.results, "check_name", "failures", "status") == {
        "filled": (2, "fail"),
        "small": (2, "warn"),
        "positive": (0, "pass"),
        "known_word": (2, "fail"),
        "once": (1, "fail"),
        "triple_once": (1, "fail"),
        "every_row_known": (3, "fail"),
        "parent_once": (1, "fail"),
        "undelivered": (None, "skipped"),
        "has_parent": (1, "fail"),
    }
    assert {check.name for check in SUITE} - set(report.failed) == {
        "small",
        "positive",
        "undelivered",
    }
    assert rows(report.skipped()) == [("undelivered", "children", "note")]


def test_sampled_run_downgrades_only_relationship_checks_to_warnings(spark, tables):
    report = build_quality_report(
        spark, tables.get, [SUITE[0], SUITE[-1]], sampled=True, by_row=True
    )
    assert collect_by_key(report.results, "check_name", "failures", "status") == {
        "filled": (2, "fail"),
        "has_parent": (2, "warn"),
    }


def test_record_appends_history_once_per_run_and_logs_failures(
    spark, tables, store, caplog
):
    report = build_quality_report(spark, tables.get, SUITE[:2])
    for run_id in (None, "nightly", "nightly"):
        report.record(store, run_id)
    assert rows(store.read(HISTORY_TABLE).groupBy("test_run_id").count(), "count") == [
        (2,),
        (2,),
    ]
    assert "failed" in caplog.text and "filled" in caplog.text


def test_result_trends_are_computed_from_recorded_history(spark, tables, store):
    build_quality_report(spark, tables.get, SUITE[:2]).record(store)
    cleaned_tables = {"children": tables["children"].dropna()}
    build_quality_report(spark, cleaned_tables.get, SUITE[:1]).record(store)
    trends_df = get_result_trends(read_recorded_results(store))
    assert collect_by_key(trends_df, "test_name", "status", "previous_status") == {
        "filled": ("pass", "fail"),
        "small": ("warn", None),
    }


def test_history_report_compares_latest_run_with_previous(spark, raw, store):
    events = [("e1", "2025-04-30"), ("e1", "2025-05-01"), ("e2", "2025-04-01")]
    raw.add(
        "raw_web_events",
        *({"id": e, "session_id": "gone", "loaded_at": parse_ts(d)} for e, d in events),
    )
    for _ in range(2):
        report = quality.check_history_report(spark, raw.dir, store.folder)
    actual = collect_by_key(
        report, "check_name", "runs_recorded", "previous_failures", "failures", "status"
    )
    assert actual["event_unique"] == (2, 0, 1, "fail")
    assert actual["event_session"] == (2, 2, 2, "warn")
    assert actual["order_unique"] == (1, None, 0, "pass")
    assert [row.test_name for row in store.read("check_issues").collect()] == [
        "event_unique",
        "event_session",
    ]
    assert rows(store.read("check_summary")) == [(30, 28 / 30, 1, 1)]


def test_rejects_duplicate_check_names(spark, tables):
    with pytest.raises(ValueError, match="distinct names"):
        build_quality_report(spark, tables.get, SUITE * 2)
