"""Helpers for building a default SparkSession and temporarily overriding any session's configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed partitions in shuffle joins, even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are built per zone or day; Spark's default of 128 groups would force sort-based aggregation of all trips.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders would force every stream and cached plan to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Trip files are about a third smaller than with Snappy and no slower to write.
    "spark.sql.parquet.compression.codec": "zstd",
}


def _local_config(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Allow scans of a few small files to be split across all cores.
        "spark.sql.files.openCostInBytes": "256k",
        # Batch jobs favor throughput over short GC pauses.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    }


def build_session(
    app_name: str,
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, or in local mode if ``local_cores`` is set."""
    local_config = _local_config(local_cores) if local_cores else {}
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_COMMON_CONFIG, **local_config, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit. A value of None unsets the key."""

    def apply_config(config: Mapping[str, str | None]) -> None:
        for key, value in config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        apply_config(settings)
        yield
    finally:
        apply_config(previous_settings)
