"""Observability models built from warehouse run history and data test results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import coalesce_false, coalesce_zero
from tillworks.operators.joins import broadcast_if_small
from tillworks.operators.ranking import deduplicate
from tillworks.operators.summaries import summarize

# Node types whose errors fail a run, and the statuses counted for each node type.
BUILD_NODE_TYPES = ("model", "snapshot", "seed")
COUNTED_OUTCOMES = {"model": ("success", "error"), "test": ("pass", "fail", "warn")}


def mart_data_quality(
    stg_test_results: DataFrame, stg_models: DataFrame, package: str
) -> DataFrame:
    """Return the latest result of each test on the models in ``package``."""
    package_models = _filter_models_by_package(package, stg_models)
    return get_latest_results(
        stg_test_results.join(package_models, "model_unique_id", "left_semi")
    )


def get_latest_results(test_results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest result of each test, breaking timestamp ties by the highest result id."""
    newest_first = [F.desc_nulls_last("created_at"), F.desc("test_result_id")]
    return deduplicate(test_results, ["test_unique_id"], newest_first).select(
        "test_unique_id",
        "model_unique_id",
        "test_name",
        "test_type",
        F.upper("severity").alias("severity"),
        "status",
        coalesce_zero("failures").alias("failures"),
        F.col("created_at").alias("last_run_at"),
        (F.col("status") == "fail").alias("is_failing"),
        (F.col("status") == "warn").alias("is_warning"),
        *extra_columns,
    )


def get_result_trends(test_results: DataFrame) -> DataFrame:
    """Extend ``get_latest_results`` with each test's run count and previous result.

    Assumes one result per test per run.
    """
    test_window = Window.partitionBy("test_unique_id")
    ordered_window = test_window.orderBy("created_at", "test_result_id")
    trend_columns = {
        "runs_recorded": F.count("*").over(test_window),
        "previous_status": F.lag("status").over(ordered_window),
        "previous_failures": F.lag("failures").over(ordered_window),
    }
    return get_latest_results(test_results.withColumns(trend_columns), *trend_columns)


def mart_pipeline_health(
    stg_invocations: DataFrame, stg_run_results: DataFrame
) -> DataFrame:
    """Count each run's nodes by type and status. Build errors fail a run; test failures do not."""
    type_col = F.col("resource_type")
    status = F.col("status")
    metrics = {}
    for kind, outcomes in COUNTED_OUTCOMES.items():
        metrics[f"{kind}_count"] = F.count_if(type_col == kind)
        for outcome in outcomes:
            metrics[f"{kind}_{outcome}_count"] = F.count_if(
                (type_col == kind) & (status == outcome)
            )
    metrics["total_seconds"] = F.sum("execution_time")
    completion_aggs = {
        "finished_at": F.max("created_at"),
        "has_build_error": F.bool_or(
            type_col.isin(*BUILD_NODE_TYPES) & (status == "error")
        ),
    }
    run_summaries = summarize(
        stg_run_results, ["invocation_id"], metrics | completion_aggs
    )
    return stg_invocations.join(run_summaries, "invocation_id", "left").select(
        "invocation_id",
        "command",
        "target_name",
        F.col("created_at").alias("started_at"),
        *(coalesce_zero(name).alias(name) for name in metrics),
        "finished_at",
        (~coalesce_false("has_build_error")).alias("is_successful"),
    )


def mart_model_performance(
    stg_run_results: DataFrame, stg_models: DataFrame, package: str
) -> DataFrame:
    """Return the duration and status of each model execution in ``package``."""
    return (
        stg_run_results.filter(F.col("resource_type") == "model")
        .withColumnRenamed("unique_id", "model_unique_id")
        .join(_filter_models_by_package(package, stg_models), "model_unique_id")
        .select(
            F.col("run_result_id").alias("model_execution_id"),
            "invocation_id",
            "model_unique_id",
            F.col("node_name").alias("model_name"),
            "schema_name",
            "status",
            F.col("execution_time").alias("execution_seconds"),
            "rows_affected",
            F.col("created_at").alias("executed_at"),
            (F.col("status") == "success").alias("is_successful"),
            (F.col("status") == "error").alias("is_error"),
        )
    )


def _filter_models_by_package(package: str, stg_models: DataFrame) -> DataFrame:
    return broadcast_if_small(stg_models.filter(F.col("package_name") == package))
