from __future__ import annotations

import duckdb
import pytest

from tests.support.compare import assert_matches_reference_sql, collect_by_key, rows
from tillworks import Warehouse
from tillworks.cli import main
from tillworks.concurrency import run_concurrently
from tillworks.plans import build, trial
from tillworks.plans.scheduled import STEPS, TEST_RESULTS_TABLE, ScheduledRun
from tillworks.quality.checks import (
    AcceptedValues,
    Check,
    InRange,
    NotNull,
    ExpressionCheck,
    Unique,
)
from tillworks.quality.full_suite import (
    get_table_resolver,
    build_declared_checks,
    get_expectations,
)
from tillworks.quality.report import HISTORY_TABLE, SKIPPED_TABLE, build_quality_report
from tillworks.quality.routine import ROUTINE_CHECKS
from tillworks.queries import quality, runs
from tillworks.queries.plain_sql import has_plain_sql
from tillworks.sources.store import TableStore
from tillworks.tables import ALL_TABLES, BUILD_LAYERS, SNAPSHOT_TABLES, TABLES_BY_NAME


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    """Run all steps on the smallest sample dataset and return the run and its outcome."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("published")))
    run = ScheduledRun(spark, str(data_dir / "sf0.001"), store)
    return run, run.run()


@pytest.fixture
def steps_taken(monkeypatch) -> list[str]:
    """Stub out every step and return a list that records the steps as they run."""
    executed_steps: list[str] = []
    for step in STEPS:
        monkeypatch.setattr(
            ScheduledRun, step, lambda _, step=step: executed_steps.append(step)
        )
    return executed_steps


def test_tables_depend_only_on_earlier_layers(spark, raw):
    shared_warehouse = Warehouse(spark, raw.dir)
    built_tables: set[str] = set()
    for layer in (SNAPSHOT_TABLES, *BUILD_LAYERS):
        for table in layer:
            warehouse = Warehouse(spark, raw.dir)
            warehouse.stg = shared_warehouse.stg
            for name in built_tables:
                warehouse.use(name, shared_warehouse.table(name))
            shared_warehouse.use(table.name, warehouse.table(table.name))
            assert set(vars(warehouse)) & set(TABLES_BY_NAME) == built_tables | {
                table.name
            }
        built_tables |= {table.name for table in layer}


def test_failed_checks_fail_run_but_keep_published_tables(finished):
    run, outcome = finished
    assert (outcome.completed, outcome.failed_step, outcome.error) == (
        STEPS,
        "test",
        None,
    )
    assert "event_unique" in outcome.failed_checks
    assert all(run.store.exists(table.name) for table in ALL_TABLES)


def test_published_tables_match_reference_sql(finished):
    run, _ = finished
    table_by_query = {table.query or table.name: table.name for table in ALL_TABLES}
    for name in filter(has_plain_sql, [*table_by_query, TEST_RESULTS_TABLE]):
        published_df = run.store.read(table_by_query.get(name, name))
        assert_matches_reference_sql(
            published_df, name, run.raw_dir, may_have_more=True
        )


def test_cli_sql_joins_published_tables_with_staging_views(spark, finished, tmp_path):
    run, _ = finished
    statement = "select count(*) as n from orders_mart left anti join stg_orders using (order_id)"
    output_path = str(tmp_path / "result")
    assert (
        main(["sql", run.raw_dir, run.store.folder, statement, "--output", output_path])
        == 0
    )
    assert rows(spark.read.parquet(output_path)) == [(0,)]


def test_rerun_is_idempotent_despite_write_failure(finished, break_off, waits):
    run, _ = finished
    counts = rows(run.row_counts(STEPS))
    orders = rows(run.store.read("orders_mart"))
    break_off(
        TableStore,
        "_write",
        when=lambda _, path, *__: path.endswith("store_orders.parquet"),
    )
    assert (
        rows(runs.scheduled_warehouse_run(run.spark, run.raw_dir, run.store.folder))
        == counts
    )
    assert rows(run.store.read("orders_mart")) == orders
    assert waits == [5]


@pytest.fixture(scope="module")
def full_results(finished):
    run, _ = finished
    return quality.full_check_suite(run.spark, run.raw_dir, run.store.folder)


def test_full_suite_runs_or_skips_every_declared_check(finished, full_results):
    run, _ = finished
    assert collect_by_key(
        full_results.groupBy("check_type").count(), "check_type", "count"
    ) == {
        "not_null": 250,
        "unique": 149,
        "relationship": 128,
        "accepted_values": 74,
        "rule": 27,
        "unique_combination": 12,
        "range": 7,
    }
    assert full_results.filter("severity = 'warn'").count() == 24
    assert full_results.filter(
        "check_name <> concat_ws('.', table_name, subject, check_type)"
    ).isEmpty()
    skipped = collect_by_key(
        run.store.read(SKIPPED_TABLE), "check_name", "lacking_columns"
    )
    assert (
        len(skipped)
        == full_results.filter("status = 'skipped' and failures is null").count()
        == 71
    )
    assert skipped["stg_promotions.1.rule"] == "starts_at,ends_at"
    assert set(rows(full_results, "check_name")) < set(
        rows(run.store.read(HISTORY_TABLE), "check_name")
    )


def test_full_suite_failure_counts_match_reference_sql(finished, full_results):
    run, _ = finished
    resolve_table = get_table_resolver(run.published(list(TABLES_BY_NAME)))
    failure_counts = collect_by_key(full_results, "check_name", "failures")
    table_names = list(get_expectations())
    with duckdb.connect() as connection:
        for name, table in zip(
            table_names,
            run_concurrently(
                run.spark, lambda n: resolve_table(n).toArrow(), table_names
            ),
        ):
            connection.register(name, table)
        for check in build_declared_checks():
            if failure_counts[check.name] is not None:
                expected = len(connection.sql(build_violations_sql(check)).fetchall())
                assert failure_counts[check.name] == expected, check.name
    assert sum(map(bool, failure_counts.values())) > 50


def build_violations_sql(check: Check) -> str:
    base_query = f"select 1 from {check.table} c"
    match check:
        case NotNull():
            return f"{base_query} where {check.column} is null"
        case ExpressionCheck():
            return f"{base_query} where not ({check.condition})"
        case InRange():
            upper_bound = "null" if check.highest is None else check.highest
            return f"{base_query} where {check.column} < {check.lowest} or {check.column} > {upper_bound}"
        case AcceptedValues():
            return f"{base_query} where {check.column} not in {check.values} group by {check.column}"
        case Unique():
            predicate = (
                "true" if check.columns[1:] else f"{check.columns[0]} is not null"
            )
            return f"{base_query} where {predicate} group by {', '.join(check.columns)} having count(*) > 1"
    parent_table, parent_key = check.target
    has_parent = f"exists (select 1 from {parent_table} p where p.{parent_key} = c.{check.column})"
    return f"{base_query} where {check.column} is not null and not {has_parent}"


def test_relationship_check_counts_orphan_rows_not_distinct_keys(spark, raw):
    raw.add("raw_items", *({"id": f"i{n}", "order_id": "gone"} for n in range(50)))
    resolve_table = get_table_resolver(Warehouse(spark, raw.dir))
    results = build_quality_report(
        spark, resolve_table, build_declared_checks("stg_order_items")
    ).results
    assert (
        collect_by_key(results, "check_name", "failures")[
            "stg_order_items.order_id.relationship"
        ]
        == 50
    )


def test_routine_checks_match_full_suite_severity_and_status(finished, full_results):
    name_overrides = {
        "order_customer": "orders.customer_id.relationship",
        "order_total_adds_up": "orders.2.rule",
        "order_items_match": "orders.1.rule",
        "session_ends_after_start": "stg_sessions.1.rule",
        "checkout_completed_has_time": "fct_checkout.1.rule",
        "refund_within_capture": "fct_payment.1.rule",
        "cart_quantity_positive": "stg_cart_items.1.rule",
        "review_rating_range": "stg_reviews.1.rule",
        "tax_rate_range": "stg_tax_rates.tax_rate.range",
        "checkout_coupon_unique": "stg_coupon_redemptions.coupon_id,checkout_id.unique_combination",
        "review_voter_unique": "stg_review_votes.review_id,customer_id.unique_combination",
    }
    full_by_name = collect_by_key(full_results, "check_name", "severity", "status")
    routine_by_name = collect_by_key(
        finished[0].store.read(TEST_RESULTS_TABLE), "check_name", "severity", "status"
    )
    for check in ROUTINE_CHECKS:
        subject = (
            check.columns[0]
            if isinstance(check, Unique)
            else getattr(check, "column", "")
        )
        full_suite_name = name_overrides.get(
            check.name, f"{check.table}.{subject}.{check.check_type}"
        )
        assert full_by_name[full_suite_name] == routine_by_name[check.name], check.name


def test_failed_step_is_retried_twice_with_backoff(
    spark, store, steps_taken, break_off, waits
):
    break_off(ScheduledRun, "build", times=2)
    assert ScheduledRun(spark, "unused", store).run().is_success
    assert (steps_taken, waits) == (list(STEPS), [5, 10])


def test_downstream_steps_are_skipped_after_failure(
    spark, store, steps_taken, break_off, waits
):
    break_off(ScheduledRun, "build", times=3)
    outcome = ScheduledRun(spark, "unused", store).run()
    assert steps_taken == ["snapshot"]
    assert str(outcome) == "Warehouse run failed at step build: made-up outage"


def test_runs_single_step_and_rejects_unknown_step(spark, store, steps_taken):
    run = ScheduledRun(spark, "unused", store)
    assert run.run(["test"]).completed == ("test",) == tuple(steps_taken)
    with pytest.raises(ValueError, match="deploy"):
        run.run(["deploy"])


def test_key_validation_rejects_duplicate_and_null_keys(spark, raw):
    warehouse = Warehouse(spark, raw.dir)
    warehouse.use(
        "orders_mart", spark.sql("select explode(array('o1', 'o1', null)) as order_id")
    )
    with pytest.raises(build.KeyConstraintError, match="key.unique.*order_id.filled"):
        build.validate_keys(warehouse, ["orders_mart"])


@pytest.mark.parametrize(
    ("target", "kept"), [("dev", trial.TRIAL_ROW_LIMIT), ("prod", 1200)]
)
def test_row_limit_applies_only_outside_production(spark, raw, store, target, kept):
    raw.add("raw_items", *({"id": f"i{n}", "order_id": "gone"} for n in range(1200)))
    results = runs.sampled_trial_build(spark, raw.dir, store.folder, target)
    expected_status = "fail" if target == "prod" else "warn"
    assert collect_by_key(results, "check_name", "failures", "status")[
        "item_order"
    ] == (kept, expected_status)
    assert store.read("stg_order_items").count() == kept


def test_trial_store_rejects_production_paths(spark, tmp_path):
    prod_dir = str(tmp_path / "live")
    for path in (prod_dir, f"file://{prod_dir}/x", f"{tmp_path}/other/../live"):
        with pytest.raises(ValueError, match="production"):
            trial.create_trial_store(spark, path, (prod_dir,))
    assert trial.create_trial_store(spark, f"{prod_dir}_dev", (prod_dir,))
