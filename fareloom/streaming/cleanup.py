"""Streaming version of the cleanup job: appends prepared trips as their files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareloom.layout import PREPARED_SCHEMA
from fareloom.streaming.feeds import load_prepared_stream
from fareloom.streaming.sinks import StreamConfig, run_to_completion, start_stream


def start_cleanup(
    trips: DataFrame, output_path: str, run: StreamConfig
) -> StreamingQuery:
    """Append a stream of prepared trips to a Parquet directory. The query is stateless and needs no shuffle.

    The file sink's metadata log hides files of uncommitted micro-batches from readers.
    """
    return start_stream(
        trips.sparkSession,
        trips.writeStream.format("parquet").option("path", output_path),
        run,
    )


def read_appended_trips(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(PREPARED_SCHEMA).parquet(output_path)


def stream_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming cleanup on both fleets' files and return the prepared 2022 trips."""
    return read_appended_trips(
        spark, run_to_completion(start_cleanup, load_prepared_stream(spark, data_dir))
    )
