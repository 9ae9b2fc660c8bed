"""Collect shuffle and task metrics for a block of code from a temporary Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_in_a_task: int = 0
    most_bytes_in_a_task: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics that are populated on exit. Per-task row counts cover shuffle reads only."""
    metrics = WorkloadMetrics()
    with TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield metrics
        events = map(json.loads, Path(folder, "events").read_text().splitlines())
    for task in filter(None, (event.get("Task Metrics") for event in events)):
        records_read = task["Shuffle Read Metrics"]["Total Records Read"]
        metrics.rows_shuffled += task["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.rows_written += task["Output Metrics"]["Records Written"]
        metrics.most_rows_in_a_task = max(metrics.most_rows_in_a_task, records_read)
        metrics.most_bytes_in_a_task = max(
            metrics.most_bytes_in_a_task, task["Peak Execution Memory"]
        )


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
