"""Commands for additional reports on prepared trips."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareloom.commands.options import (
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    PREPARED_TRIPS_OPTION,
    command,
    option,
    read_prepared_trips,
    required,
)
from fareloom.layout import DESTINATION_COLUMNS
from fareloom.models import anomalies, tariffs, zone_clusters
from fareloom.network import balancing, communities, fastest_paths, flow_rank
from fareloom.operators.totals import aggregate_trip_totals
from fareloom.period import Period
from fareloom.quality import plausibility
from fareloom.reports import (
    demand,
    destinations,
    estimates,
    fleet_use,
    flows,
    revenue,
    travel_times,
)
from fareloom.sources.folders import write_output

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "airfields": revenue.airfield_months,
    "anomalies": anomalies.score_anomalies,
    "bill-mismatches": plausibility.reconcile_bills,
    "borough-flows": flows.borough_flows,
    "cab-runs": fleet_use.fewest_runs,
    "charges": revenue.charges_by_month,
    "communities": communities.find_communities,
    "direction-imbalance": flows.direction_imbalance,
    "distance-bands": revenue.fares_by_distance,
    "distinct-routes": estimates.distinct_routes,
    "dominant-pairs": estimates.dominant_pairs,
    "fare-percentiles": estimates.fare_percentiles,
    "fastest-paths": fastest_paths.travel_time_matrix,
    "fleet-shares": demand.fleet_shares,
    "flow-rank": flow_rank.rank_locations,
    "impossible-trips": plausibility.impossible_trips,
    "net-flow": demand.hourly_net_flow,
    "overpriced-trips": plausibility.overpriced_trips,
    "payments": destinations.payment_report,
    "peak-load": fleet_use.peak_load,
    "pooling": fleet_use.pooling_potential,
    "speeds": travel_times.hourly_speeds,
    "subtotals": lambda trips_df: destinations.build_subtotal_report(
        aggregate_trip_totals(trips_df, DESTINATION_COLUMNS)
    ),
    "tariffs": tariffs.fit_tariffs,
    "tip-ranges": lambda trips_df: destinations.compute_tip_rate_intervals(
        aggregate_trip_totals(trips_df, DESTINATION_COLUMNS)
    ),
    "top-destinations": flows.top_destinations,
    "travel-times": travel_times.travel_time_quantiles,
    "waits": fleet_use.waits_after_dropoff,
    "weekly-profile": demand.weekly_profile,
    "zone-clusters": zone_clusters.cluster_locations,
}

_DAILY_REPORTS: dict[str, Callable[[DataFrame, Period], DataFrame]] = {
    "spikes": demand.demand_spikes,
    "trend": revenue.daily_trend,
}

_YEARS_OPTION = required(
    "--years", "the two years", type=int, nargs=2, metavar=("EARLIER", "LATER")
)


@command(
    option("name", "which report", choices=REPORTS),
    PREPARED_TRIPS_OPTION,
    OUTPUT_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Write the selected report from prepared trips."""
    write_output(REPORTS[args.name](read_prepared_trips(spark, args)), args.output)


@command(
    option("name", "which report", choices=_DAILY_REPORTS),
    PREPARED_TRIPS_OPTION,
    *PERIOD_OPTIONS,
    OUTPUT_OPTION
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Write a daily report for a period, accounting for days with no trips."""
    trips_df = read_prepared_trips(spark, args).filter(
        args.period.has_day_of("pickup_datetime")
    )
    write_output(_DAILY_REPORTS[args.name](trips_df, args.period), args.output)


@command(
    PREPARED_TRIPS_OPTION,
    required("--quarter", "which quarter", type=int, choices=[1, 2, 3, 4]),
    _YEARS_OPTION,
    OUTPUT_OPTION,
)
def compare_years(spark: SparkSession, args: Namespace) -> None:
    """Write trip counts and billed amounts per destination for the same quarter of two years."""
    trips_df = read_prepared_trips(spark, args)
    write_output(
        destinations.compare_quarters(trips_df, args.quarter, *args.years), args.output
    )


@command(PREPARED_TRIPS_OPTION, _YEARS_OPTION, OUTPUT_OPTION)
def balance(spark: SparkSession, args: Namespace) -> None:
    """Write one year's origin-destination matrix, scaled to a later year's pickup and dropoff totals."""
    write_output(
        balancing.balance_routes(read_prepared_trips(spark, args), *args.years),
        args.output,
    )


@command(
    PREPARED_TRIPS_OPTION,
    option("--one-in", "draw one trip in so many", type=int, default=100),
    option("--seed", "another seed gives another sample", type=int, default=0),
    OUTPUT_OPTION,
)
def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a reproducible, weighted sample stratified by fleet and pickup borough."""
    write_output(
        estimates.sample_trips(
            read_prepared_trips(spark, args), args.one_in, args.seed
        ),
        args.output,
    )


COMMANDS = (report, daily, compare_years, balance, sample)
