"""Compare each job's output with its reference SQL, run by DuckDB on the same data directory."""

import pytest

from fareloom.plans import analysis, cleanup, monthly_folders, preparation
from fareloom.quality import drift, inputs, plausibility, rejections, surcharges
from fareloom.reports import (
    demand,
    destinations,
    estimates,
    fleet_use,
    flows,
    revenue,
    travel_times,
)
from fareloom.streaming import cleanup as streamed_cleanup
from fareloom.streaming import demand as streamed_demand
from fareloom.streaming import first_sightings, tips
from fareloom.upkeep import archive, loading, lookup_editions, repeats
from tests.comparing import assert_matches_sql

STATED_IN_SQL = {
    preparation.prepared_trips: preparation.PREPARED_TRIPS_SQL,
    preparation.normalize_yellow_trips: preparation.NORMALIZED_YELLOW_SQL,
    preparation.normalize_green_trips: preparation.NORMALIZED_GREEN_SQL,
    preparation.combine_trips: preparation.NORMALIZED_TRIPS_SQL,
    preparation.clean_non_negative: preparation.NON_NEGATIVE_GREEN_SQL,
    preparation.clean_date_range: preparation.SECOND_QUARTER_YELLOW_SQL,
    preparation.attach_locations: preparation.RAW_YELLOW_WITH_ZONES_SQL,
    cleanup.cleanup_across_years: preparation.PREPARED_ACROSS_YEARS_SQL,
    analysis.analysis_job: analysis.COMBINED_REPORTS_SQL,
    monthly_folders.write_trips_by_month: monthly_folders.MONTHLY_PARTITIONS_SQL,
    destinations.tips_by_dropoff_zone: destinations.TIP_REPORT_SQL,
    destinations.tips_keeping_null_amounts: destinations.LENIENT_TIP_REPORT_SQL,
    destinations.tip_rate_intervals: destinations.TIP_RATE_INTERVALS_SQL,
    destinations.average_fare_by_destination: destinations.FARE_REPORT_SQL,
    destinations.popular_origin_destination: destinations.PAIR_REPORT_SQL,
    destinations.destination_subtotals: destinations.DESTINATION_SUBTOTALS_SQL,
    destinations.tips_by_payment_type: destinations.TIPS_BY_PAYMENT_TYPE_SQL,
    destinations.year_over_year_by_destination: destinations.FIRST_QUARTER_COMPARISON_SQL,
    revenue.daily_trip_trend: revenue.DAILY_TREND_SQL,
    revenue.monthly_revenue_by_charge: revenue.CHARGES_BY_MONTH_SQL,
    revenue.fare_by_distance_band: revenue.FARES_BY_DISTANCE_SQL,
    revenue.airfield_traffic: revenue.AIRFIELD_MONTHS_SQL,
    revenue.net_revenue_after_refunds: revenue.NET_REVENUE_SQL,
    demand.weekly_demand_profile: demand.WEEKLY_PROFILE_SQL,
    demand.fleet_share_by_zone: demand.FLEET_SHARES_SQL,
    demand.zone_net_flow: demand.HOURLY_NET_FLOW_SQL,
    demand.zone_demand_spikes: demand.DEMAND_SPIKES_SQL,
    flows.borough_flow_shares: flows.BOROUGH_FLOWS_SQL,
    flows.top_destinations_per_origin: flows.TOP_DESTINATIONS_SQL,
    flows.route_direction_imbalance: flows.DIRECTION_IMBALANCE_SQL,
    travel_times.route_travel_times: travel_times.TRAVEL_TIME_QUANTILES_SQL,
    travel_times.speed_by_borough_and_hour: travel_times.HOURLY_SPEEDS_SQL,
    fleet_use.peak_concurrent_trips: fleet_use.PEAK_LOAD_SQL,
    fleet_use.wait_for_next_pickup: fleet_use.WAITS_AFTER_DROPOFF_SQL,
    fleet_use.shareable_trips: fleet_use.POOLING_POTENTIAL_SQL,
    estimates.approx_heavy_routes: estimates.DOMINANT_PAIRS_SQL,
    rejections.quarantine_rejected_trips: rejections.REJECTED_TRIPS_SQL,
    rejections.cleanup_row_counts: rejections.ROWS_BY_STAGE_SQL,
    rejections.cleanup_losses_by_destination: rejections.LOSSES_BY_DESTINATION_SQL,
    rejections.amount_violations_by_file: rejections.AMOUNT_VIOLATIONS_SQL,
    rejections.unmatched_location_ids: rejections.UNMATCHED_IDS_SQL,
    inputs.raw_column_profile: inputs.COLUMN_PROFILE_SQL,
    inputs.late_trips_by_file: inputs.PICKUP_MONTHS_PER_FILE_SQL,
    inputs.vendor_feed_gaps: inputs.FEED_GAPS_SQL,
    inputs.zone_lookup_audit: inputs.LOOKUP_AUDIT_SQL,
    drift.monthly_file_drift: drift.FILE_DRIFT_SQL,
    plausibility.implausible_trips: plausibility.IMPOSSIBLE_TRIPS_SQL,
    plausibility.total_amount_mismatches: plausibility.RECONCILED_BILLS_SQL,
    plausibility.fare_outliers_by_route: plausibility.OVERPRICED_TRIPS_SQL,
    surcharges.fill_missing_surcharges: surcharges.IMPUTED_SURCHARGES_SQL,
    archive.archive_old_trips: archive.HALF_YEAR_ARCHIVE_SQL,
    loading.apply_reissued_files: loading.TRIPS_AFTER_REISSUES_SQL,
    lookup_editions.upsert_zone_lookup: lookup_editions.MERGED_LOOKUP_SQL,
    lookup_editions.relabel_prepared_trips: lookup_editions.RELABELLED_TRIPS_SQL,
    repeats.deduplicate_trips: repeats.DISTINCT_YELLOW_SQL,
    repeats.reissue_differences: repeats.REVISION_DIFF_SQL,
    repeats.reissue_summary: repeats.REISSUE_SUMMARY_SQL,
    streamed_cleanup.stream_cleanup: preparation.PREPARED_TRIPS_SQL,
    tips.stream_tips_by_dropoff_zone: destinations.TIP_REPORT_SQL,
    streamed_demand.stream_sliding_zone_demand: streamed_demand.SLIDING_DEMAND_SQL,
    streamed_demand.stream_zone_busy_spells: streamed_demand.DEMAND_SESSIONS_SQL,
    first_sightings.stream_deduplicate_trips: first_sightings.DISTINCT_GREEN_SQL,
    first_sightings.stream_refund_matches: first_sightings.YELLOW_REFUND_MATCHES_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", STATED_IN_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_full_year_of_trips(spark, medium_data, job):
    assert_matches_sql(job(spark, medium_data), STATED_IN_SQL[job], medium_data)


@parametrize_jobs
def test_matches_sql_on_edge_cases_in_non_default_time_zone(
    spark, awkward_data, set_setting, job
):
    set_setting("spark.sql.session.timeZone", "America/St_Johns")
    assert_matches_sql(job(spark, awkward_data), STATED_IN_SQL[job], awkward_data)


@parametrize_jobs
def test_matches_sql_on_empty_trip_tables(spark, data_without_trips, job):
    assert_matches_sql(
        job(spark, data_without_trips), STATED_IN_SQL[job], data_without_trips
    )
