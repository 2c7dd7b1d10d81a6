"""Synthetic text generators and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so vi pa do ku le".split(),
    "bb": "sch über ung keit zä pf berg tz ö lich ach st".split(),
    "cc": "ло ва ни ко ра ст же ми ту да ше ль".split(),
}

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row original text_hash chosen copy cut stretches wanted fingerprint component_id score lang_pred statistics "
    "ids start length count rank cell bucket buckets square distances draw number part ngram _salt _salts a.b"
).split()


def words(count: int, seed: object, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(count: int, seed: object, language: str = "aa") -> str:
    """Generate ``count`` words of text, with nine words per sentence and four sentences per line."""
    sampled_words = words(count, seed, language)
    sentences = [
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra ``CONFLICTING_COLUMN_NAMES`` columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    ]
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``n_chars``."""
    return make_table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
    )


def edge_case_documents(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, short and very long texts, plus duplicate rows and duplicate or null IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two Words",
        "Ünï 字  🙂　 x\x00y",
        prose(70_000, "long"),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, prose(80, "repeated row"))] * 2,
        (first_id + 11, prose(80, "first of one id")),
        (first_id + 11, prose(80, "second of one id")),
        (None, prose(80, "no id")),
        (None, None),
    ]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, using a null-safe sort key."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
