"""Measure the execution memory Spark tasks use for sorts, aggregations and joins."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_peak_write_memory(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run `action` and return the highest peak execution memory, in bytes, of any write task.

    Metrics come from an event log written to `log_dir`, which must not already exist.
    """
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    write_metrics = [
        task for task in task_metrics if task["Output Metrics"]["Records Written"]
    ]
    return max(task["Peak Execution Memory"] for task in write_metrics)
