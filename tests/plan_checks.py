"""Test helpers for inspecting physical plans and execution metrics."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager


def physical_plan(df, mode="simple"):
    """Return the plan that `df.explain` would print, as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_scalable(df):
    """Assert the plan has no Cartesian or nested loop joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


def get_output_row_counts(df, operator):
    """Return the output row count of each plan node whose name contains `operator`. Call after collecting `df`."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return [
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if operator in node.nodeName()
    ]


@contextmanager
def rows_moved(spark):
    """Yield a Counter filled on exit with the block's job metrics: rows `read`, rows `shuffled` and `shuffled_bytes`."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = store.lastStageAttempt(stage_id)
            metrics.update(
                read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
            )
            metrics.update(shuffled_bytes=attempt.shuffleWriteBytes())
