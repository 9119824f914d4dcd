"""Test helpers for inspecting Spark query plans, shuffle files and stage metrics."""

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of a local session's shuffle files on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of input records its scans produce."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records it writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def get_max_rows_per_sorting_scan_task(
    spark: SparkSession, action: Callable[[], object]
) -> float:
    """Run the action and return the highest mean rows per task among scan stages that sort or aggregate."""
    stages = (
        stage
        for stage in _run_and_get_stages(spark, action)
        if stage.peakExecutionMemory()
    )
    return max(stage.inputRecords() / stage.numTasks() for stage in stages)


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages immediately. They did no work, so they are safe to ignore.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
