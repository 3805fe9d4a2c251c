"""Event reporting jobs: counts per event name, run snapshots and report tables.

The report table is append-only and holds one cumulative snapshot per run, told apart
by its ``sync_date`` stamp; totals of different snapshots are never summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from ..functions import event_date, hour_start, nfc_form, sync_stamp
from ..operators.events import (
    cumulative_snapshots,
    date_bounds,
    dedupe_deliveries,
    distinct_event_counts,
    event_counts,
    filter_date_range,
    first_deliveries,
)
from ..operators.reconcile import reconcile_reports
from ..operators.reports import flatten_report_rows as flatten_rows
from ..operators.sessions import sessionize
from ..session import ensure_utc, read_table, work_dir
from ..sinks.csv import write_headerless_csv as write_csv
from ..sinks.partitioned import write_partitioned
from ..sinks.tables import append_table, ensure_table
from ..sources.csv import read_headerless_csv as read_csv

REPORT_SCHEMA = StructType(
    [
        StructField("event_name", StringType()),
        StructField("total_events", LongType()),
        StructField("sync_date", StringType()),
    ]
)

# The event report counts from this date unless told otherwise.
DEFAULT_START = "2020-01-01"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "web_events")


def report_snapshot(events: DataFrame, start, as_of) -> DataFrame:
    """One run of the event report: distinct events per exact name, stamped."""
    kept = filter_date_range(events, "event_ts", start, "today", as_of)
    return event_counts(kept).select("event_name", "total_events", sync_stamp(as_of).alias("sync_date"))


def event_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per exact event name over the whole table; null names group."""
    return event_counts(_events(spark, tables_dir).select("event_name", "event_id"))


def filter_event_dates(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-03-01",
    end: str = "today",
    as_of: str = "2024-03-31 12:00:00",
) -> DataFrame:
    """Deliveries whose UTC event date is in [start, end]; ``end='today'`` is as_of's date."""
    return filter_date_range(_events(spark, tables_dir), "event_ts", start, end, as_of)


def stamp_sync_date(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-30 23:59:59.987654") -> DataFrame:
    """Stamp every property row with one run time, to the second (fraction dropped)."""
    ensure_utc(spark)
    props = read_table(spark, tables_dir, "properties")
    return props.select("property_id", sync_stamp(as_of).alias("sync_date"))


def event_report_snapshot(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    as_of: str = "2024-06-30 12:00:00",
    report_table: str | None = None,
) -> DataFrame:
    """Count events per name from ``start`` through as_of's date and append the snapshot.

    The report table is created on first use; earlier snapshots stay as they are and a
    rerun appends another. Returns this run's snapshot.
    """
    target = report_table or work_dir(spark, "event_report") + "/report"
    ensure_table(spark, target, REPORT_SCHEMA)
    staged = work_dir(spark, "event_report") + "/snapshot"
    report_snapshot(_events(spark, tables_dir), start, as_of).write.parquet(staged)
    snap = spark.read.parquet(staged)
    append_table(snap, target)
    return snap


def append_report_snapshots(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    runs: tuple[str, ...] = ("2024-06-30 12:00:00", "2024-12-31 12:00:00"),
) -> DataFrame:
    """Run the event report once per ``runs`` stamp into a new table; return the table."""
    target = work_dir(spark, "report_runs") + "/report"
    events = _events(spark, tables_dir)
    for as_of in runs:
        ensure_table(spark, target, REPORT_SCHEMA)
        append_table(report_snapshot(events, start, as_of), target)
    return spark.read.parquet(target)


def _month_ends(year: int) -> list[dt.date]:
    ends = []
    for m in range(1, 13):
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        ends.append(nxt - dt.timedelta(days=1))
    return ends


def backfill_report(
    events: DataFrame, run_dates: list[dt.date], start, run_time: dt.time, target: str
) -> None:
    """Append the snapshots of many past runs to ``target`` in one pass over the events."""
    snaps = cumulative_snapshots(events, run_dates, start)
    stamp = F.date_format(
        F.make_timestamp(
            F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"),
            F.lit(run_time.hour), F.lit(run_time.minute), F.lit(run_time.second),
        ),
        "yyyy-MM-dd HH:mm:ss",
    )
    ensure_table(events.sparkSession, target, REPORT_SCHEMA)
    append_table(snaps.select("event_name", "total_events", stamp.alias("sync_date")), target)


def _monthly_report_table(spark: SparkSession, tables_dir: str, year: int, start: str) -> str:
    target = work_dir(spark, "monthly_report") + "/report"
    backfill_report(_events(spark, tables_dir), _month_ends(year), start, dt.time(12), target)
    return target


def latest_snapshot(report: DataFrame) -> DataFrame:
    """Rows of the latest snapshot only: the current totals."""
    latest = report.agg(F.max("sync_date").alias("_latest"))
    return report.join(latest, report["sync_date"] == latest["_latest"], "left_semi")


def snapshot_delta(report: DataFrame) -> DataFrame:
    """Each name's growth since the previous snapshot (0 before its first appearance)."""
    stamps = report.select("sync_date").distinct()
    prev = stamps.select(
        "sync_date", F.lag("sync_date").over(Window.orderBy("sync_date")).alias("_prev")
    )
    cur = report.join(prev, "sync_date")
    old = report.select(
        F.col("sync_date").alias("_old_sync"),
        F.col("event_name").alias("_old_name"),
        F.col("total_events").alias("_old_total"),
    )
    joined = cur.join(
        old,
        (cur["_prev"] == old["_old_sync"]) & cur["event_name"].eqNullSafe(old["_old_name"]),
        "left",
    )
    previous = F.coalesce(F.col("_old_total"), F.lit(0)).cast("bigint")
    return joined.select(
        "sync_date",
        "event_name",
        "total_events",
        previous.alias("previous_total"),
        (F.col("total_events") - previous).alias("delta"),
    )


def latest_report_snapshot(
    spark: SparkSession, tables_dir: str, year: int = 2024, start: str = DEFAULT_START
) -> DataFrame:
    """Build a year of month-end snapshots, then return the latest one."""
    target = _monthly_report_table(spark, tables_dir, year, start)
    return latest_snapshot(spark.read.parquet(target))


def report_snapshot_delta(
    spark: SparkSession, tables_dir: str, year: int = 2024, start: str = DEFAULT_START
) -> DataFrame:
    """Build a year of month-end snapshots, then give growth per snapshot and name."""
    target = _monthly_report_table(spark, tables_dir, year, start)
    return snapshot_delta(spark.read.parquet(target))


def report_backfill_daily(
    spark: SparkSession, tables_dir: str, year: int = 2024, start: str = DEFAULT_START
) -> DataFrame:
    """Append the snapshot of every daily run of ``year`` to a report table and return it."""
    days = [dt.date(year, 1, 1) + dt.timedelta(days=i) for i in range((dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days)]
    target = work_dir(spark, "daily_report") + "/report"
    backfill_report(_events(spark, tables_dir), days, start, dt.time(0), target)
    return spark.read.parquet(target).select(
        F.to_date(F.substring("sync_date", 1, 10)).alias("run_date"), "event_name", "total_events"
    )


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events and distinct non-null users per UTC event day and name."""
    ev = _events(spark, tables_dir)
    return ev.groupBy(event_date("event_ts").alias("event_date"), "event_name").agg(
        F.count_distinct("event_id").alias("total_events"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )


def event_counts_by_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per property and name, labelled with the property's display name.

    The count runs first; the label join then touches one row per (property, name), and
    Spark broadcasts the property table only when its measured size allows.
    """
    counts = distinct_event_counts(_events(spark, tables_dir), ["property_id", "event_name"])
    props = read_table(spark, tables_dir, "properties").select("property_id", "display_name")
    return counts.join(props, "property_id", "left").select(
        "property_id", "display_name", "event_name", "total_events"
    )


def top_users_by_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` user ids with most distinct events and their share of all events."""
    ev = _events(spark, tables_dir)
    total = ev.agg(F.count_distinct("event_id")).first()[0]
    per_user = distinct_event_counts(ev.where(F.col("user_pseudo_id").isNotNull()), ["user_pseudo_id"])
    order = [F.col("total_events").desc(), F.col("user_pseudo_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "user_pseudo_id", "total_events",
        (F.col("total_events") / F.lit(total)).alias("share"),
    )


def dedup_event_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest received delivery, with the delivery count."""
    return dedupe_deliveries(_events(spark, tables_dir), count_as="deliveries")


def hourly_counts_late_cutoff(spark: SparkSession, tables_dir: str, allowed_hours: int = 2) -> DataFrame:
    """Events per UTC hour of event time, split into on-time and late deliveries.

    A delivery is late when received more than ``allowed_hours`` after its hour ended.
    """
    ev = dedupe_deliveries(_events(spark, tables_dir).select("event_id", "received_ts", "event_ts"))
    start = hour_start("event_ts")
    deadline = start + F.expr(f"INTERVAL {1 + allowed_hours} HOURS")
    late = F.col("received_ts") > deadline
    return ev.groupBy(start.alias("window_start")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")
    )


def approx_distinct_users(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per property and UTC month."""
    ev = _events(spark, tables_dir)
    return ev.groupBy("property_id", F.trunc("event_ts", "month").alias("month")).agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("users")
    )


def approx_events_per_user_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of distinct events per user, per property.

    Per-user counts are exact; the quantiles come from Spark's mergeable quantile
    summary (rank error about 1/accuracy of the users).
    """
    ev = _events(spark, tables_dir).where(F.col("user_pseudo_id").isNotNull())
    per_user = distinct_event_counts(ev, ["property_id", "user_pseudo_id"], alias="c")
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("property_id").agg(F.count(F.lit(1)).alias("users"), q.alias("_q")).select(
        "property_id", "users",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_pages(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 10000) -> DataFrame:
    """Heavy hitters: the ``k`` page locations with most distinct events.

    After deliveries are deduplicated, each task folds its pages into a frequent-items
    sketch of ``tracked`` counters and only sketches are merged, so distinct URLs are
    never shuffled. Count error is at most a small fraction of all events.
    """
    ev = dedupe_deliveries(_events(spark, tables_dir).select("event_id", "received_ts", "page_location"))
    top = ev.where(F.col("page_location").isNotNull()).agg(
        F.expr(f"approx_top_k(page_location, {int(k)}, {int(tracked)})").alias("_top")
    )
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("page_location"), F.col("_t.count").cast("bigint").alias("events")
    )


def event_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event names that differ only in case, outer spaces/tabs or Unicode form.

    The normal form is computed once per distinct name (a small table), not per event.
    """
    ev = _events(spark, tables_dir).where(F.col("event_name").isNotNull())
    names = ev.select("event_name").distinct().withColumn("form", nfc_form("event_name"))
    pairs = ev.select("event_name", "event_id").join(names, "event_name")
    grouped = pairs.groupBy("form").agg(
        F.sort_array(F.collect_set("event_name")).alias("variants"),
        F.count_distinct("event_id").alias("events"),
    )
    return grouped.where(F.size("variants") >= 2)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "report_responses")


def flatten_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored report row as (response, position, event name, count)."""
    return flatten_rows(_responses(spark, tables_dir))


STAGED_REPORT_SCHEMA = "response_id BIGINT, row_pos INT, event_name STRING, total_events BIGINT"


def write_headerless_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Stage the flattened report rows as headerless CSV, overwriting; read them back."""
    target = path or work_dir(spark, "staged_rows") + "/rows"
    write_csv(flatten_report_rows(spark, tables_dir), target)
    return read_csv(spark, target, STAGED_REPORT_SCHEMA)


def read_headerless_csv(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-30 12:00:00") -> DataFrame:
    """Stage stamped report rows as CSV, then read them by position with given types."""
    target = work_dir(spark, "staged_report") + "/report"
    rows = flatten_report_rows(spark, tables_dir).select(
        "event_name", "total_events", sync_stamp(as_of).alias("sync_date")
    )
    write_csv(rows, target)
    return read_csv(spark, target, REPORT_SCHEMA)


def report_response_load(
    spark: SparkSession, tables_dir: str, as_of: str = "2024-06-30 12:00:00", report_table: str | None = None
) -> DataFrame:
    """Flatten stored responses, stamp them, stage as CSV, read back and append.

    Returns the appended rows as read back from the staged file.
    """
    base = work_dir(spark, "response_load")
    staged = base + "/staged"
    target = report_table or base + "/report"
    stamped = flatten_report_rows(spark, tables_dir).withColumn("sync_date", sync_stamp(as_of))
    write_csv(stamped, staged)
    back = read_csv(spark, staged, STAGED_REPORT_SCHEMA + ", sync_date STRING")
    ensure_table(spark, target, back.schema)
    append_table(back, target)
    return back


def write_partitioned_events(
    spark: SparkSession,
    tables_dir: str,
    replace_from: str = "2024-03-01",
    replace_to: str = "2024-03-31",
    keep_name: str = "page_view",
) -> DataFrame:
    """Write events partitioned by UTC event date, then overwrite a range of days.

    The second write uses dynamic partition overwrite, so only the days it writes are
    replaced; every other day keeps its original rows. Days of the range that are left
    without a row lose their folder.
    """
    target = work_dir(spark, "events_by_day") + "/events"
    ev = _events(spark, tables_dir).withColumn("event_date", event_date("event_ts"))
    write_partitioned(ev, target, ["event_date"])
    march = filter_date_range(ev, "event_ts", replace_from, replace_to).where(F.col("event_name") == keep_name)
    write_partitioned(march, target, ["event_date"])
    old = filter_date_range(ev, "event_ts", replace_from, replace_to).select("event_date").distinct()
    for (day,) in old.join(march.select("event_date").distinct(), "event_date", "left_anti").collect():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/event_date={day}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.parquet(target).select(*ev.columns)


def report_event_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report answers against counts recomputed from the event log.

    See ``tidelake.operators.reconcile`` for how the per-response date ranges are
    answered without joining every event to every response.
    """
    return reconcile_reports(_responses(spark, tables_dir), _events(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: events split by more than ``gap_minutes`` of inactivity."""
    first = first_deliveries(_events(spark, tables_dir), "user_pseudo_id", "event_ts", "event_id")
    return sessionize(first.where(F.col("user_pseudo_id").isNotNull()), gap_minutes=gap_minutes)
