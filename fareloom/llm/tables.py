"""Corpus table reader and the column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

from fareloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_id() -> Column:
    return col("doc_id").cast("bigint")


def document_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_id().alias("doc_id"), document_text().alias("text")
    )


DOCUMENT_KEY = ["doc_id", "text_hash"]


def with_document_key(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select the composite document key, then ``columns``. The key distinguishes texts that share a ``doc_id``."""
    return documents.select(
        document_id().alias("doc_id"),
        xxhash64(document_text()).alias("text_hash"),
        *columns
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` of ``num_folds`` deterministic folds. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
