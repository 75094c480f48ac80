"""Queries for the data quality, run health and build time report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import true_fraction, sum_or_zero
from tillworks.operators.ranking import with_rank
from tillworks.operators.summaries import value_counts


def build_quality_summary(latest_results: DataFrame) -> DataFrame:
    """Compute test count, pass rate, and failure and warning counts."""
    return latest_results.agg(
        F.count("*").alias("tests"),
        true_fraction(F.col("status").eqNullSafe("pass")).alias("test_pass_rate"),
        F.count_if("is_failing").alias("failing_tests"),
        F.count_if("is_warning").alias("warning_tests"),
    )


def count_quality_tests(latest_results: DataFrame) -> DataFrame:
    """Count data quality tests by status and by type."""
    return value_counts(latest_results, ["status", "test_type"], "tests")


def get_quality_issues(latest_results: DataFrame) -> DataFrame:
    """Return tests with failures or warnings, sorted with failures first."""
    issues = latest_results.filter(F.col("is_failing") | F.col("is_warning"))
    return issues.orderBy(F.desc("is_failing"), "test_unique_id")


def build_pipeline_summary(runs: DataFrame) -> DataFrame:
    """Compute warehouse run count, success rate, failure count and average duration."""
    return runs.agg(
        F.count("*").alias("runs"),
        true_fraction("is_successful").alias("run_success_rate"),
        F.count_if(~F.col("is_successful")).alias("failed_runs"),
        F.avg("total_seconds").alias("avg_run_seconds"),
    )


def compute_execution_totals(executions: DataFrame) -> DataFrame:
    """Compute execution count, distinct model count, success rate and average duration."""
    return executions.agg(
        F.count("*").alias("executions"),
        F.count_distinct("model_unique_id").alias("models"),
        true_fraction("is_successful").alias("success_rate"),
        F.avg("execution_seconds").alias("avg_seconds"),
    )


def rank_models_by_build_time(executions: DataFrame) -> DataFrame:
    """Rank warehouse models by average build time, slowest first."""
    model_stats = (
        executions.dropna(subset="model_name")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("executions"),
            F.avg("execution_seconds").alias("avg_seconds"),
            F.max("execution_seconds").alias("max_seconds"),
            F.count_if("is_error").alias("error_count"),
            sum_or_zero("rows_affected").alias("rows_affected"),
        )
    )
    return with_rank(
        model_stats, [F.desc_nulls_last("avg_seconds"), "model_name"], "slowness_rank"
    )
