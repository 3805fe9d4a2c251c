"""Inactivity sessions per user, parallel even for a user with a huge share of events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sessionize(
    events: DataFrame,
    by: Sequence[str] = ("user_pseudo_id",),
    ts: str = "event_ts",
    tie: str = "event_id",
    gap_minutes: int = 30,
    bucket_unit: str = "hour",
    sums: Mapping[str, Column] | None = None,
    firsts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per session: ``by``, ``session_no`` (1.. in time order), start, end and events.

    A session starts at a user's first event and after any gap longer than ``gap_minutes`` between
    consecutive events (exactly the gap continues it). ``sums`` adds totals over a session's events
    and ``firsts`` the first value that isn't null, by ``ts`` and then ``tie``.

    Events are first joined to pieces of sessions within each ``bucket_unit`` of time, so no task
    holds a whole user. Only the pieces, a few per bucket, meet to be joined across buckets.
    """
    sums, firsts, gap = sums or {}, firsts or {}, F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = events.select(
        *by, F.col(ts).alias("_ts"), F.col(tie).alias("_tie"), F.date_trunc(bucket_unit, ts).alias("_bucket"),
        *[c.alias(name) for name, c in sums.items()], *[c.alias(name) for name, c in firsts.items()],
    )
    in_bucket = Window.partitionBy(*by, "_bucket").orderBy("_ts", "_tie")
    before = F.lag("_ts").over(in_bucket)
    begun = rows.withColumn("_begins", (before.isNull() | (F.col("_ts") > before + gap)).cast("int"))
    pieces = begun.withColumn("_piece", F.sum("_begins").over(in_bucket)).groupBy(*by, "_bucket", "_piece").agg(
        F.min("_ts").alias("session_start"), F.max("_ts").alias("session_end"), F.count("*").alias("events"),
        *[F.sum(name).alias(name) for name in sums],
        *[F.min(F.when(F.col(name).isNotNull(), F.struct("_ts", "_tie", name))).alias(name) for name in firsts],
    )
    of_user = Window.partitionBy(*by).orderBy("session_start")
    ended = F.lag("session_end").over(of_user)
    joined = pieces.withColumn("_begins", (ended.isNull() | (F.col("session_start") > ended + gap)).cast("int"))
    return joined.withColumn("session_no", F.sum("_begins").over(of_user).cast("int")).groupBy(*by, "session_no").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        *[F.sum(name).alias(name) for name in sums],
        *[F.min(name)[name].alias(name) for name in firsts],
    )
