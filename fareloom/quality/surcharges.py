"""Impute missing surcharges to recover otherwise valid trips that cleaning would reject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, isnull, struct, when

from fareloom.functions.logic import any_of
from fareloom.functions.numbers import sum_columns
from fareloom.layout import ROUTE_KEY
from fareloom.operators.cleaning import (
    is_non_negative,
    split_present_and_missing_columns,
)
from fareloom.operators.joins import broadcast_if_small
from fareloom.sources.scratch import materialize
from fareloom.sources.tables import read_table

# Surcharges determined by a trip's pickup and dropoff locations.
ROUTE_SURCHARGES = ("congestion_surcharge", "airport_fee")


def compute_surcharge_modes(
    raw_trips: DataFrame, surcharges: Sequence[str]
) -> DataFrame:
    """Compute the mode of each surcharge's valid values per route, as ``usual_<name>``. Ties use the smallest value."""
    frequencies = (
        raw_trips.dropna(subset=ROUTE_KEY)
        .unpivot(list(ROUTE_KEY), list(surcharges), "surcharge", "value")
        .filter(is_non_negative("value") & ~isnan("value"))
        .groupBy(*ROUTE_KEY, "surcharge", "value")
        .count()
    )
    sort_key = struct(-col("count"), "value")
    return frequencies.groupBy(*ROUTE_KEY).agg(
        *(
            F.min(when(col("surcharge") == name, sort_key))["value"].alias(
                f"usual_{name}"
            )
            for name in surcharges
        )
    )


def impute_surcharges(
    raw_trips: DataFrame, surcharges: Sequence[str] = ROUTE_SURCHARGES
) -> DataFrame:
    """Return the rows with a null surcharge, imputed with the route's mode where available.

    ``num_filled`` counts the imputed values in each row. ``total_amount`` is unchanged, and surcharge columns
    missing from the fleet's schema are skipped.
    """
    surcharges, _ = split_present_and_missing_columns(raw_trips, surcharges)
    route_modes = broadcast_if_small(
        materialize(compute_surcharge_modes(raw_trips, surcharges), "usual-surcharges")
    )
    num_filled = sum_columns(
        (isnull(name) & isnotnull(f"usual_{name}")).cast("int") for name in surcharges
    )
    return (
        raw_trips.filter(any_of(map(isnull, surcharges)))
        .join(route_modes, list(ROUTE_KEY), "left")
        .withColumns(
            {
                "num_filled": num_filled,
                **{name: coalesce(name, f"usual_{name}") for name in surcharges},
            }
        )
        .select(*raw_trips.columns, "num_filled")
    )


def fill_missing_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw yellow trips with a null congestion surcharge or airport fee, imputed with the route's mode."""
    return impute_surcharges(read_table(spark, data_dir, "yellow_trips"))


_MODE_SQL_TEMPLATE = """
SELECT PULocationID, DOLocationID, {column} AS usual FROM yellow_trips WHERE {column} >= 0 AND NOT isnan({column})
GROUP BY PULocationID, DOLocationID, usual
QUALIFY row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY count(*) DESC, usual) = 1
"""

IMPUTED_SURCHARGES_SQL = f"""
SELECT t.* REPLACE (
           coalesce(t.congestion_surcharge, c.usual) AS congestion_surcharge,
           coalesce(t.airport_fee, a.usual) AS airport_fee
       ),
       (t.congestion_surcharge IS NULL AND c.usual IS NOT NULL)::INT
           + (t.airport_fee IS NULL AND a.usual IS NOT NULL)::INT AS num_filled
FROM yellow_trips t
LEFT JOIN ({_MODE_SQL_TEMPLATE.format(column="congestion_surcharge")}) c USING (PULocationID, DOLocationID)
LEFT JOIN ({_MODE_SQL_TEMPLATE.format(column="airport_fee")}) a USING (PULocationID, DOLocationID)
WHERE t.congestion_surcharge IS NULL OR t.airport_fee IS NULL
"""
