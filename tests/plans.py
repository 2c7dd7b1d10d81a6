"""Reading physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode)
    return printed.getvalue()


def shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """The names of the columns that each shuffle carries, from the first shuffle to the last."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(rows, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
