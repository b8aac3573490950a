"""Helpers for measuring shuffles and generating wide order lines that are expensive to shuffle."""

from random import Random
from uuid import uuid4

LINE_COUNT, NAME_BYTES = 2000, 1000


def make_wide_lines():
    """Generate order lines with random item names that resist compression. 1% are duplicated; 1% have an unknown contract."""
    rng = Random(0)
    lines = [
        {
            "po_line_id": f"L{i}",
            "contract_id": "unknown" if i % 100 == 1 else ("C", " C ", None)[i % 3],
            "item_name": rng.randbytes(NAME_BYTES // 2).hex(),
        }
        for i in range(LINE_COUNT)
    ]
    return lines + lines[::100]


def _collect_stages(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the total shuffle bytes written."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def measure_max_shuffle_rows(spark, action):
    """Run `action` and return the maximum number of rows written by a single shuffle."""
    return max(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))
