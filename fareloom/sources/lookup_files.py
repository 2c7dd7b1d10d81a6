"""Readers for the zone lookup, which is delivered as a CSV file with a header.

The first four fields are read by position as the id, borough, zone and service zone, regardless of the header. All
fields are read verbatim as strings. Empty and missing fields become null; extra fields and blank lines are ignored.
Multiline records are not supported, so an unbalanced quote cannot corrupt other rows.
"""

import csv
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, posexplode, split

from fareloom.layout import LOOKUP_SCHEMA

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {"encoding": "UTF-8", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from its CSV file or from a ``.parquet`` copy."""
    lookup_df = (
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else _read_csv(spark, path)
    )
    return lookup_df.select(
        *(col(name).cast("string").alias(name) for name in LOOKUP_SCHEMA.names)
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    _check_header(spark, path)
    return spark.read.options(**_CSV_OPTIONS).csv(path, LOOKUP_SCHEMA, header=True)


def _check_header(spark: SparkSession, path: str) -> None:
    for (line,) in spark.read.text(path).filter(col("value").rlike(r"\S")).take(1):
        header = next(csv.reader([line]))[: len(LOOKUP_SCHEMA)]
        if [name.strip().lower() for name in header] != [
            name.lower() for name in LOOKUP_SCHEMA.names
        ]:
            logger.warning(
                "%s has the header %s; its first columns are read as %s",
                path,
                header,
                LOOKUP_SCHEMA.names,
            )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one lookup file as ``line_no`` and ``line_text``, for jobs where later lines take precedence."""
    _check_header(spark, path)
    lines_df = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", r"\r\n|\r|\n"))
    )
    return lines_df.select(
        (col("pos") + 1).cast("bigint").alias("line_no"), col("col").alias("line_text")
    )


def parse_lookup_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines into lookup rows, keeping ``line_no``. The first non-blank line is the header."""
    non_blank_df = lines_df.filter(col("line_text").rlike(r"\S"))
    data_lines_df = non_blank_df.filter(
        col("line_no") > non_blank_df.agg(F.min("line_no")).scalar()
    )
    fields = from_csv("line_text", LOOKUP_SCHEMA.toDDL(), _CSV_OPTIONS)
    return data_lines_df.select("line_no", fields.alias("cells")).select(
        "line_no", "cells.*"
    )


PARSED_LOOKUP_LINES_SQL = r"""
SELECT line_no, cells[1] AS LocationID, cells[2] AS Borough, cells[3] AS Zone, cells[4] AS service_zone
FROM (
    SELECT line_no,
           [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] cells
    FROM zone_lookup_lines
    WHERE trim(line_text) <> '' AND line_no > (SELECT min(line_no) FROM zone_lookup_lines)
)
"""
