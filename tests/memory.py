"""Helpers for checking task memory usage and shuffle metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

# Large enough for the broadcast lookup table, but not for NUM_COPIES trips of about 300 bytes each.
_MAX_BYTES = 8 << 20
NUM_COPIES = 50_000


def replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``NUM_COPIES`` times, interleaving the copies in a single partition."""
    return (
        df.sparkSession.range(NUM_COPIES, numPartitions=1)
        .crossJoin(df.hint("broadcast"))
        .drop("id")
    )


@contextmanager
def _capture_spark_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events after the block exits."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    events = []
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), uri, log_conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield events
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events.extend(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the total number of shuffle records written."""
    with _capture_spark_events(df.sparkSession) as events:
        df.collect()
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


@contextmanager
def assert_rows_are_written_as_they_come(spark: SparkSession) -> Iterator[None]:
    """Assert that the block writes rows and that no write task buffers them in memory."""
    with _capture_spark_events(spark) as events:
        yield
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    peak_bytes = [
        metrics["Peak Execution Memory"]
        for metrics in task_metrics
        if metrics["Output Metrics"]["Records Written"]
    ]
    assert (
        peak_bytes and max(peak_bytes) < _MAX_BYTES
    ), f"bytes held by the writing tasks: {peak_bytes}"


@contextmanager
def assert_rows_are_shuffled_as_they_come(
    spark: SparkSession, expected_count: int
) -> Iterator[None]:
    """Assert that the block shuffles ``expected_count`` rows and that no map or reduce task buffers them in memory."""
    with _capture_spark_events(spark) as events:
        yield
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )
        == expected_count
    )
    peak_bytes = [metrics["Peak Execution Memory"] for metrics in task_metrics]
    assert max(peak_bytes) < _MAX_BYTES, f"bytes held by the tasks: {peak_bytes}"
