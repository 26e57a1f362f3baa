"""Collect Spark execution metrics for a block of code from an event log scoped to that block."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from getsuji import settings


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    most_rows_shuffled_to_a_task: int = 0
    has_sorted_to_write: bool = False


def create_baseline_session(
    spark: SparkSession, task_rows: int | None = None
) -> SparkSession:
    """Create a session with no concurrent file writers (Spark's default) and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    if task_rows:
        session.conf.set(settings.TASK_ROWS, task_rows)
    return session


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics for the enclosed block. They are populated when the block exits."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    metrics.most_rows_shuffled_to_a_task = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )
    operators_per_plan = [
        _collect_operator_names(event["sparkPlanInfo"])
        for event in events
        if "sparkPlanInfo" in event
    ]
    metrics.has_sorted_to_write = any(
        {"Sort", "WriteFiles"} <= operators for operators in operators_per_plan
    )


def _collect_operator_names(plan: dict) -> set[str]:
    return {plan["nodeName"]}.union(*map(_collect_operator_names, plan["children"]))
