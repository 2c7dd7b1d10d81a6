"""Helpers for starting streaming queries with exactly-once output across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom.sources.folders import join_path, matching_paths
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import new_scratch_path

# State grows with the input, so use RocksDB to keep it on disk instead of the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a stream. The checkpoint must be on storage shared by all executors.

    With an ``interval`` such as ``"15 minutes"``, the query runs until stopped. Without one, it processes all
    available data and terminates, and can be restarted later.
    """

    checkpoint_path: str
    interval: str | None = None


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    with _state_defaults(spark):
        return (
            writer.option("checkpointLocation", config.checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


def write_part_per_batch(
    stream_df: DataFrame,
    table: MultipartTable,
    config: StreamConfig,
    output_mode: str = "append",
    write: Callable[[int, DataFrame], None] | None = None,
) -> StreamingQuery:
    """Write micro-batch N as part N of a table. A custom ``write`` callback must commit the part as its last step.

    Writes are idempotent: replaying a batch whose part is already committed leaves the table unchanged. A mismatched
    table and checkpoint raise an error, since batches would otherwise be silently skipped.
    """
    if table.latest() is not None and not matching_paths(
        table.spark, join_path(config.checkpoint_path, "*")
    ):
        raise ValueError(
            f"{table.root} was written under another checkpoint than {config.checkpoint_path}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_finished(batch_id):
            # Stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id > 0 and not table.is_finished(batch_id - 1):
            raise RuntimeError(
                f"{table.root} lacks the batches that {config.checkpoint_path} has seen"
            )
        else:
            (write or table.write)(batch_id, batch_df)

    return start_stream(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        config,
    )


def run_to_completion(
    start_query: Callable[..., StreamingQuery], source_df: DataFrame, *args
) -> str:
    """Run a ``start_...`` function on all available data in a new scratch directory and return its output path."""
    root = new_scratch_path(source_df.sparkSession, "stream")
    output_path = join_path(root, "output")
    start_query(
        source_df, *args, output_path, StreamConfig(join_path(root, "checkpoint"))
    ).awaitTermination()
    return output_path
