"""Reconcile stored report answers with counts recomputed from the event log.

Each response asks for distinct events per name of one property over its own date
range. Joining every event to every response whose range covers it would multiply the
event log by the number of overlapping responses. Instead:

* each event counts once on every day that it was delivered, per (property, name, day);
  a running sum over days then answers any range as ``sum(.. end) - sum(.. start - 1)``;
* an event delivered on several days of a range must count once there, so each later day
  whose previous one lies in the range too is taken off again. Those are counted per pair
  of days, so what meets the ranges is bounded by the calendar, not by the events.

Ranges that several responses ask for are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import event_date
from .reports import flatten_report_rows


def response_ranges(responses: DataFrame) -> DataFrame:
    """``response_id, property_id, _start, _end``; ``today`` means the request's UTC date."""
    end = F.when(F.col("end_date") == "today", event_date("requested_ts")).otherwise(F.to_date("end_date"))
    return responses.select(
        "response_id", "property_id", F.to_date("start_date").alias("_start"), end.alias("_end")
    )


def reconcile_reports(responses: DataFrame, events: DataFrame) -> DataFrame:
    ranges = response_ranges(responses)
    reported = (
        flatten_report_rows(responses)
        .groupBy("response_id", "event_name")
        .agg(F.sum("total_events").alias("reported"))
    )

    keys = ["property_id", "event_name"]
    asked = ranges.select("property_id", "_start", "_end").distinct()
    days = F.sort_array(F.collect_set(event_date("event_ts")))
    visits = (
        events.groupBy(*keys, "event_id").agg(days.alias("_days"))
        .select(*keys, F.explode(F.transform("_days", lambda d, i: F.struct(d.alias("_d"), F.get("_days", i - 1).alias("_before")))).alias("_v"))
        .groupBy(*keys, "_v._d", "_v._before").agg(F.count(F.lit(1)).alias("_c"))
    )

    edges = F.array(
        F.struct(F.col("_end").alias("_d"), F.lit(1).alias("_sign")),
        F.struct(F.date_sub("_start", 1).alias("_d"), F.lit(-1).alias("_sign")),
    )
    points = asked.select("*", F.explode(edges).alias("_p")).select("property_id", "_start", "_end", "_p.*")
    looked_up = visits.select(*keys).distinct().join(points.select("property_id", "_d").distinct(), "property_id")
    daily = visits.select(*keys, "_d", "_c").unionByName(looked_up.withColumn("_c", F.lit(0).cast("bigint")))
    so_far = Window.partitionBy(*keys).orderBy("_d")
    running = daily.groupBy(*keys, "_d").agg(F.sum("_c").alias("_c")).withColumn("_run", F.sum("_c").over(so_far))
    visited = points.join(running, ["property_id", "_d"]).withColumn("_n", F.col("_sign") * F.col("_run"))

    again = visits.where(F.col("_before").isNotNull()).join(asked, "property_id")
    again = again.where((F.col("_before") >= F.col("_start")) & (F.col("_d") <= F.col("_end"))).withColumn("_n", -F.col("_c"))

    answer = ["property_id", "_start", "_end", "event_name", "_n"]
    observed = (
        visited.select(*answer).unionByName(again.select(*answer))
        .groupBy(*answer[:-1]).agg(F.sum("_n").alias("observed"))
        .where(F.col("observed") > 0)
        .join(ranges, ["property_id", "_start", "_end"])
    )

    o = observed.select(F.col("response_id").alias("_or"), F.col("event_name").alias("_on"), "observed")
    both = reported.join(
        o,
        (reported["response_id"] == o["_or"]) & reported["event_name"].eqNullSafe(o["_on"]),
        "full_outer",
    )
    props = ranges.select(F.col("response_id").alias("_rid"), "property_id")
    out = both.select(
        F.coalesce("response_id", "_or").alias("response_id"),
        F.when(F.col("response_id").isNotNull(), F.col("event_name")).otherwise(F.col("_on")).alias("event_name"),
        F.col("reported").cast("bigint").alias("reported"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
    )
    return out.join(props, out["response_id"] == props["_rid"]).select(
        "response_id", "property_id", "event_name", "reported", "observed",
        (F.col("observed") - F.col("reported")).alias("diff"),
    )
