"""Capture execution metrics for a block of code from Spark's JVM status stores."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Executed plans (including writes) and the shuffle records read by each task of each stage.

    ``shuffled_bytes`` holds the shuffle bytes written by each stage.
    """

    plans: list[str] = field(default_factory=list)
    nodes: list[str] = field(default_factory=list)
    stages: list[list[int]] = field(default_factory=list)
    shuffled_bytes: list[int] = field(default_factory=list)

    def scans(self, table: str) -> int:
        return sum(
            bool(re.match(rf"FileScan.*/{table}\.parquet", node)) for node in self.nodes
        )

    @property
    def shuffled_rows(self) -> int:
        return sum(map(sum, self.stages))

    def busiest_share(self, least_rows: int) -> float:
        """Measure skew as the largest fraction of a stage's shuffled rows read by a single task.

        Stages that read fewer than ``least_rows`` rows are ignored.
        """
        return max(
            max(task_rows) / sum(task_rows)
            for task_rows in self.stages
            if sum(task_rows) >= least_rows
        )


@contextmanager
def observed(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. No other jobs may run concurrently."""
    spark_context = spark._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    spark_context.listenerBus().waitUntilEmpty()
    previous_ids = [
        e.executionId()
        for e in _iter_jvm_collection(
            sql_store.executionsList(max(sql_store.executionsCount() - 1, 0), 1)
        )
    ]
    yield (metrics := ExecutionMetrics())
    spark_context.listenerBus().waitUntilEmpty()
    execution_id = max(previous_ids, default=-1) + 1
    while (execution := sql_store.execution(execution_id)).isDefined():
        metrics.plans.append(execution.get().physicalPlanDescription())
        metrics.nodes += [
            node.desc()
            for node in _iter_jvm_collection(
                sql_store.planGraph(execution_id).allNodes()
            )
        ]
        for stage_id in _iter_jvm_collection(execution.get().stages()):
            tasks = _iter_jvm_collection(
                spark_context.statusStore().taskList(stage_id, 0, 10_000)
            )
            task_metrics = [
                task.taskMetrics().get() for task in tasks if task.status() == "SUCCESS"
            ]
            metrics.stages.append(
                [m.shuffleReadMetrics().recordsRead() for m in task_metrics]
            )
            metrics.shuffled_bytes.append(
                sum(m.shuffleWriteMetrics().bytesWritten() for m in task_metrics)
            )
        execution_id += 1


def _iter_jvm_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
