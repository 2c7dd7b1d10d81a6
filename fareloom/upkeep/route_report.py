"""An origin-destination report that is updated incrementally, one file month at a time."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StringType

from fareloom.layout import FLEETS, ZONE_PAIR_COLUMNS, build_schema
from fareloom.operators.totals import (
    TOTALS_SCHEMA,
    totals_merge_exprs,
    aggregate_trip_totals,
)
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.reports.destinations import build_pair_report
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import cached

logger = logging.getLogger(__name__)

_STORED_SCHEMA = build_schema(
    *TOTALS_SCHEMA,
    **dict.fromkeys([*ZONE_PAIR_COLUMNS, "last_file_month"], StringType()),
)


class RouteReport:
    """Persisted totals per zone pair.

    Each merge commits a new version together with the fleets and months it includes. Merges are therefore idempotent:
    each fleet's month is counted once, even if it is redelivered or its merge is interrupted and retried.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = MultipartTable(spark, root, _STORED_SCHEMA)

    def merged_files(self) -> dict[str, list[str]]:
        """Return the fleets whose trips have been merged, keyed by ``file_month``."""
        return self._versions.latest_note()

    def merge(self, trips: DataFrame, file_month: str) -> bool:
        """Merge one ``file_month`` for the fleets not yet merged for it, without reading other months.

        Returns False if there are no new trips. The month can then be retried once they have arrived.
        """
        fleets_by_month = self.merged_files()
        merged_fleets = fleets_by_month.get(file_month, [])
        is_pending_fleet = col("taxi_type").isin(
            [fleet.name for fleet in FLEETS if fleet.name not in merged_fleets]
        )
        pending_trips = trips.filter(
            (col("file_month") == file_month) & is_pending_fleet
        )
        with cached(
            aggregate_trip_totals(pending_trips, ["taxi_type", *ZONE_PAIR_COLUMNS])
        ) as new_totals:
            new_fleets = new_totals.agg(collect_set("taxi_type")).first()[0]
            if not new_fleets:
                logger.info(
                    "%s brings no trips that the route report lacks", file_month
                )
                return False
            merged_totals = (
                self._versions.read_latest()
                .unionByName(
                    new_totals.drop("taxi_type").withColumn(
                        "last_file_month", lit(file_month)
                    )
                )
                .groupBy(*ZONE_PAIR_COLUMNS)
                .agg(
                    *totals_merge_exprs(),
                    F.max("last_file_month").alias("last_file_month"),
                )
            )
            self._versions.write(
                self._versions.next_number(),
                merged_totals,
                fleets_by_month | {file_month: sorted(merged_fleets + new_fleets)},
            )
        return True

    def read(self) -> DataFrame:
        """Return the report by descending trip count, with the latest ``file_month`` in which each pair had a trip."""
        return build_pair_report(self._versions.read_latest(), "last_file_month")


MERGED_PAIR_REPORT_SQL = f"""
SELECT pickup_zone, dropoff_zone, avg(total_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_distance, count(*) AS num_trips, max(file_month) AS last_file_month
FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
"""
