"""Helpers for collecting I/O metrics from Spark stages and tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class WorkloadMetrics(NamedTuple):
    """Counts of rows read from and written to files and checkpoints, excluding shuffles."""

    read: int
    written: int


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_after(stage_id: int):
        jvm_context.listenerBus().waitUntilEmpty()
        stages_desc = (
            jvm_context.statusStore()
            .stageList(empty_list, False, False, empty_quantiles, empty_list)
            .iterator()
        )
        while (
            stages_desc.hasNext() and (stage := stages_desc.next()).stageId() > stage_id
        ):
            yield stage

    last_stage_id = next((stage.stageId() for stage in iter_stages_after(-1)), -1)
    action()
    return list(iter_stages_after(last_stage_id))


def measure_workload(
    spark: SparkSession, action: Callable[[], object]
) -> WorkloadMetrics:
    """Return the total rows read and written across all stages triggered by ``action``."""
    counts = [
        (stage.inputRecords(), stage.outputRecords())
        for stage in _capture_stages(spark, action)
    ]
    return WorkloadMetrics(*map(sum, zip(*counts)))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle records written across all stages triggered by ``action``."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def bytes_read_by_task(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Return the bytes read from files and caches by each task that ``action`` triggers."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    bytes_per_task = []
    for stage in _capture_stages(spark, action):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        bytes_per_task += [
            tasks.apply(i).taskMetrics().get().inputMetrics().bytesRead()
            for i in range(tasks.size())
        ]
    return bytes_per_task
