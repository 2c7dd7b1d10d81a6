"""Deduplicate raw trips and diff file revisions.

Trips have no ID, so rows are duplicates if all their values match under null-safe equality. Duplicates are partially
aggregated before the shuffle, so heavily duplicated rows do not increase its cost.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from fareloom.functions.numbers import sum_or_zero
from fareloom.layout import YELLOW, Fleet
from fareloom.operators.joins import broadcast_if_small
from fareloom.sources.folders import overwrite_and_read
from fareloom.sources.scratch import materialize, new_scratch_path
from fareloom.sources.tables import read_table
from fareloom.upkeep.loading import list_file_revisions


def distinct_trips(raw_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return one row per trip, with its earliest ``file_month`` and its ``num_copies`` across all files."""
    # Encode months as integers: min() on a string forces a sort aggregate, while an integer allows a hash aggregate.
    distinct_months = raw_df.select("file_month").dropna().distinct()
    ranked_months = distinct_months.withColumn(
        "_month", row_number().over(Window.orderBy("file_month"))
    )
    month_lookup = broadcast_if_small(materialize(ranked_months, "file-months"))
    dedup_columns = [
        *fleet.time_columns,
        *(
            name
            for name in raw_df.columns
            if name not in (*fleet.time_columns, "file_month")
        ),
    ]
    grouped = raw_df.join(month_lookup, "file_month", "left").groupBy(*dedup_columns)
    trips = grouped.agg(F.min("_month").alias("_month"), count("*").alias("num_copies"))
    return trips.join(month_lookup, "_month", "left").select(
        *raw_df.columns, "num_copies"
    )


def diff_revisions(
    originals: DataFrame, reissues: DataFrame, fleet: Fleet
) -> DataFrame:
    """Return the rows whose occurrence count differs between a reissued file and its previous revision.

    Each row counts as "after" for its own revision and "before" for the next, so one aggregation compares all revisions.
    Original files that were never reissued are not read.
    """
    revisions_by_month = defaultdict(list)
    for file in list_file_revisions({fleet: reissues}):
        revisions_by_month[file.file_month].append(file.revision)
    months = lit(list(revisions_by_month)).cast("array<string>")
    revision_map = map_from_arrays(
        months, lit(list(revisions_by_month.values())).cast("array<array<int>>")
    )
    revisions = revision_map[col("file_month")]

    def build_diff_tag(revision: Column, is_after: bool) -> Column:
        return struct(revision.alias("revision"), lit(is_after).alias("is_after"))

    next_revision = get(
        revisions, array_position(revisions, col("revision")).cast("int")
    )
    original_tags = array(build_diff_tag(get(revisions, 0), is_after=False))
    reissue_tags = array(
        build_diff_tag(col("revision"), is_after=True),
        build_diff_tag(next_revision, is_after=False),
    )
    return (
        originals.filter(col("file_month").isin(list(revisions_by_month)))
        .select("*", inline(original_tags))
        .unionByName(reissues.select(*originals.columns, inline(reissue_tags)))
        .filter(isnotnull("revision"))
        .groupBy(*originals.columns, "revision")
        .agg(
            count_if(~col("is_after")).alias("copies_before"),
            count_if("is_after").alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def summarize_differences(diff_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Summarize the output of :func:`diff_revisions` per reissue, to help decide whether to load it.

    A removed row and an added row with the same vendor, times and route count as one corrected trip. The remaining
    rows are withdrawn or new. ``revenue_change`` is the net change in the file's sum of ``total_amount``.
    """
    revision_key = ["file_month", "revision"]
    count_delta = col("copies_after") - col("copies_before")
    trip_changes = diff_df.groupBy(*revision_key, *fleet.trip_key).agg(
        sum_or_zero(when(count_delta < 0, -count_delta)).alias("gone"),
        sum_or_zero(when(count_delta > 0, count_delta)).alias("come"),
        F.sum(count_delta * col("total_amount")).alias("revenue_change"),
    )
    num_corrected = least("gone", "come")
    return trip_changes.groupBy(*revision_key).agg(
        F.sum(num_corrected).alias("num_corrected"),
        F.sum(col("gone") - num_corrected).alias("num_withdrawn"),
        F.sum(col("come") - num_corrected).alias("num_new"),
        sum_or_zero("revenue_change").alias("revenue_change"),
    )


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw yellow trips within and across files, and write the result."""
    trips = distinct_trips(read_table(spark, data_dir, "yellow_trips"), YELLOW)
    return overwrite_and_read(trips, new_scratch_path(spark, "distinct-trips"))


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows added or removed by each reissued yellow file. A correction is one removal plus one addition."""
    originals = read_table(spark, data_dir, "yellow_trips")
    reissues = read_table(spark, data_dir, "yellow_reissues")
    return diff_revisions(originals, reissues, YELLOW)


def reissue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected, withdrawn and new trips per reissued yellow file. Reissues with no changes are omitted."""
    return summarize_differences(reissue_differences(spark, data_dir), YELLOW)


DISTINCT_YELLOW_SQL = """
SELECT * EXCLUDE (file_month), min(file_month) AS file_month, count(*) AS num_copies FROM yellow_trips GROUP BY ALL
"""

REVISION_DIFF_SQL = """
WITH editions AS (
    SELECT file_month, revision, lag(revision) OVER (PARTITION BY file_month ORDER BY revision) AS predecessor
    FROM (SELECT DISTINCT file_month, revision FROM yellow_reissues)
), compared AS (
    SELECT *, true AS is_after FROM yellow_reissues
    UNION ALL SELECT r.* REPLACE (e.revision AS revision), false
              FROM yellow_reissues r JOIN editions e ON e.file_month = r.file_month AND e.predecessor = r.revision
    UNION ALL SELECT t.*, e.revision, false
              FROM yellow_trips t JOIN editions e ON e.file_month = t.file_month AND e.predecessor IS NULL
)
SELECT * EXCLUDE (is_after), count(*) FILTER (NOT is_after) AS copies_before, count(*) FILTER (is_after) AS copies_after
FROM compared GROUP BY ALL HAVING copies_before <> copies_after
"""

REISSUE_SUMMARY_SQL = f"""
SELECT file_month, revision, sum((moved - abs(net)) // 2)::BIGINT AS num_corrected,
       sum(greatest(-net, 0))::BIGINT AS num_withdrawn, sum(greatest(net, 0))::BIGINT AS num_new,
       coalesce(sum(amount), 0) AS revenue_change
FROM (
    SELECT file_month, revision, sum(abs(copies_after - copies_before)) AS moved,
           sum(copies_after - copies_before) AS net, sum((copies_after - copies_before) * total_amount) AS amount
    FROM ({REVISION_DIFF_SQL})
    GROUP BY file_month, revision, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
)
GROUP BY ALL
"""
