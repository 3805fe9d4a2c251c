"""Operators over the raw event log: date filters, delivery dedup and event counts.

Event counts are always counts of distinct ``event_id``: a redelivered event counts once.
Spark plans ``count(distinct)`` as a partial aggregate on (group, event_id) followed by
a count per group, so a hot group (one crawler, one popular event name) is spread over
the cluster by ``event_id`` before it is counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import event_date, utc_timestamp


def date_bounds(
    start: str | dt.date, end: str | dt.date = "today", as_of: str | dt.datetime | None = None
) -> tuple[dt.date, dt.date]:
    """Resolve an inclusive date range; ``end='today'`` means the UTC date of ``as_of``."""
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    if isinstance(end, str) and end.strip().lower() == "today":
        now = utc_timestamp(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc)
        end_d = now.astimezone(dt.timezone.utc).date()
    else:
        end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    return start_d, end_d


def filter_date_range(
    df: DataFrame,
    ts: str,
    start: str | dt.date,
    end: str | dt.date = "today",
    as_of: str | dt.datetime | None = None,
) -> DataFrame:
    """Keep rows whose UTC date of ``ts`` lies in [start, end], both inclusive.

    Written as a half-open range on the timestamp itself so that Parquet min/max
    statistics prune row groups (the filter shows up in ``PushedFilters``).
    """
    start_d, end_d = date_bounds(start, end, as_of)
    lo = utc_timestamp(start_d)
    hi = utc_timestamp(end_d + dt.timedelta(days=1))
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def dedupe_deliveries(
    df: DataFrame, key: str = "event_id", received: str = "received_ts", count_as: str | None = None
) -> DataFrame:
    """One row per ``key``: the delivery received first.

    Ties on ``received`` go to the delivery whose remaining columns are smallest in
    column order (nulls first, text by code point), so the result is deterministic.
    ``count_as`` adds the number of deliveries per key.
    """
    others = [c for c in df.columns if c not in (key, received)]
    order = F.struct(F.col(received).alias(received), *[F.col(c).alias(c) for c in others])
    aggs = [F.min(order).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def first_deliveries(events: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each event's first delivery, chosen as by ``dedupe_deliveries``.

    Columns behind the last one asked for can't change the choice in a way that shows, so they
    aren't read.
    """
    last = max(events.columns.index(c) for c in columns)
    read = [c for i, c in enumerate(events.columns) if i <= last or c in ("event_id", "received_ts")]
    return dedupe_deliveries(events.select(*read)).select(*columns)


def distinct_event_counts(
    df: DataFrame,
    by: Sequence[str | Column],
    key: str = "event_id",
    alias: str = "total_events",
) -> DataFrame:
    """Distinct ``key`` count per group; a null group value forms its own group."""
    return df.groupBy(*by).agg(F.count_distinct(key).alias(alias))


def event_counts(events: DataFrame, dimensions: Sequence[str] = ("event_name",)) -> DataFrame:
    """The event report's core: distinct events per dimension value."""
    return distinct_event_counts(events, list(dimensions))


def cumulative_snapshots(
    events: DataFrame,
    run_dates: Sequence[dt.date],
    start: str | dt.date,
    ts: str = "event_ts",
    name: str = "event_name",
    key: str = "event_id",
) -> DataFrame:
    """The report each run would produce, for many run dates in one pass.

    A run on day d counts distinct events per name dated from ``start`` through d. An
    event counts in every run from the first run on or after its earliest date, so the
    events are grouped once by (name, first run) and the totals are running sums over
    the small (name x run) table. This replaces one full scan per run with one scan.

    Returns ``run_date, event_name, total_events``: one row per run and name seen by
    then.
    """
    runs = sorted(set(run_dates))
    if not runs:
        raise ValueError("run_dates must not be empty")
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    kept = filter_date_range(events, ts, start_d, runs[-1])
    first_dates = kept.groupBy(name, key).agg(F.min(event_date(ts)).alias("_d"))
    per_day = first_dates.groupBy(name, "_d").agg(F.count(F.lit(1)).alias("_n"))
    run_array = F.array(*[F.lit(d) for d in runs])
    per_run = per_day.select(
        name,
        F.element_at(F.filter(run_array, lambda r: r >= F.col("_d")), 1).alias("run_date"),
        "_n",
    ).groupBy(name, "run_date").agg(F.sum("_n").alias("_n"))
    first_run = per_run.groupBy(name).agg(F.min("run_date").alias("_first"))
    grid = first_run.select(
        F.col(name).alias("_g_name"),
        F.explode(F.filter(run_array, lambda r: r >= F.col("_first"))).alias("_g_run"),
    )
    inc = per_run.select(
        F.col(name).alias("_i_name"), F.col("run_date").alias("_i_run"), F.col("_n").alias("_i_n")
    )
    joined = grid.join(
        inc,
        on=[F.col("_g_name").eqNullSafe(F.col("_i_name")), F.col("_g_run") == F.col("_i_run")],
        how="left",
    ).select(
        F.col("_g_name").alias(name),
        F.col("_g_run").alias("run_date"),
        F.coalesce(F.col("_i_n"), F.lit(0)).alias("_n"),
    )
    w = Window.partitionBy(name).orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "run_date", name, F.sum("_n").over(w).cast("bigint").alias("total_events")
    )
