"""Extend a trip store's period by backfilling only the missing trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from fareloom.layout import TRIP_TIME_COLUMNS, Fleet
from fareloom.operators.totals import aggregate_by_pickup_month
from fareloom.period import Period
from fareloom.upkeep.loading import list_file_revisions, prepare_files
from fareloom.upkeep.trip_store import TripStore


def backfill_period(
    store: TripStore,
    raw_by_fleet: Mapping[Fleet, DataFrame],
    lookup: DataFrame,
    period: Period,
) -> DataFrame:
    """Append trips from already loaded files that fall within ``period`` but not entirely within the stored period.

    This includes trips that span a previous boundary. Any file can contain such trips, so ``raw_by_fleet`` must
    include every loaded file at its stored revision. Existing rows are unchanged, and the backfill is idempotent.

    Returns ``rows_before``, ``rows_added`` and ``rows_after`` for each fleet and pickup month.
    """
    manifest = store.ledger()
    new_part = None
    if manifest.period not in (None, period):
        if not period.covers(manifest.period):
            raise ValueError(f"{period} does not cover the stored {manifest.period}")
        available_revisions = {
            (file.key, file.revision) for file in list_file_revisions(raw_by_fleet)
        }
        if missing_keys := [
            key
            for key, file in manifest.files.items()
            if (key, file.revision) not in available_revisions
        ]:
            raise ValueError(
                f"the stored editions of these files were not offered: {missing_keys}"
            )
        trips = prepare_files(raw_by_fleet, manifest.files.values(), lookup, period)
        new_part = store.commit(
            trips.filter(~manifest.period.holds(*TRIP_TIME_COLUMNS)),
            manifest.files.values(),
            period,
        )
    is_backfilled = col("part").eqNullSafe(new_part)
    return aggregate_by_pickup_month(
        store.read("part"),
        ["taxi_type"],
        count_if(~is_backfilled).alias("rows_before"),
        count_if(is_backfilled).alias("rows_added"),
        count("*").alias("rows_after"),
    )
