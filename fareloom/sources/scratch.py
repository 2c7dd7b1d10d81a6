"""Intermediate results: cached, or written to the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.folders import join_path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under a parent directory named after the application id."""
    app_dir = f"fareloom-{spark.sparkContext.applicationId}"
    return join_path(_get_scratch_root(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    The copy survives executor loss, truncates lineage in iterative jobs, and gives the optimizer its actual size.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
