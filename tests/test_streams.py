"""Streams resume from their checkpoints without losing or repeating work."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tidelake.plans.ingest import promote_files
from tidelake.sinks.text import append_text
from tidelake.streaming.events import running_event_counts
from tidelake.streaming.gate import gate_stream
from tidelake.streaming.updates import consume_updates

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_consumer_reads_each_line_once(spark, scratch):
    rows = [("feed_a", "x"), ("feed_a", ""), ("feed_b", "tab\t"), ("feed_b", "ünï")]
    df = spark.createDataFrame(rows, "dataset string, line string")
    for part in (df.limit(2), df.subtract(df.limit(2))):
        append_text(part, scratch + "/ds")
        consume_updates(spark, scratch + "/ds", scratch + "/out", scratch + "/cp").awaitTermination()
    consume_updates(spark, scratch + "/ds", scratch + "/out", scratch + "/cp").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == sorted(rows)


def test_running_counts_ignore_late_redeliveries(spark, scratch):
    schema = "event_id long, event_name string"
    batches = [[(1, "a"), (2, "a"), (3, None)], [(1, "a"), (4, "b")], [(2, "a"), (5, None)]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).write.mode("append").parquet(scratch + "/land")
        stream = spark.readStream.schema(schema).parquet(scratch + "/land")
        running_event_counts(stream, scratch + "/counts", scratch + "/cp").awaitTermination()
    got = {r.event_name: r.total_events for r in spark.read.parquet(scratch + "/counts").collect()}
    assert got == {"a": 2, "b": 1, None: 2}


def test_running_counts_save_only_what_changed(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    for part in range(2):
        spark.range(part * 1000, part * 1000 + 1000).selectExpr("id event_id", "'a' event_name").write.mode("append").parquet(scratch + "/land")
        stream = spark.readStream.schema("event_id long, event_name string").parquet(scratch + "/land")
        running_event_counts(stream, scratch + "/counts", scratch + "/cp").awaitTermination()
    assert spark.read.parquet(scratch + "/counts").first().total_events == 2000
    assert glob.glob(scratch + "/cp/state/*/0/*.changelog")
    assert spark.conf.get(setting) == before


def test_gate_state_survives_restart_between_inputs(spark, scratch):
    schema = "tenant_id long, dataset string, update_id long, arrived_ts timestamp"
    batches = [[(1, "feed_a", 1, T0), (2, "feed_b", 2, T0)],
               [(1, "feed_a", 3, T0 + dt.timedelta(hours=1)), (1, "feed_b", 4, T0 + dt.timedelta(hours=2)),
                (2, "feed_c", 5, T0 + dt.timedelta(hours=2))],
               [(2, "feed_a", 6, T0 + dt.timedelta(hours=3)), (1, "feed_b", 7, T0 + dt.timedelta(hours=4))]]
    for b in batches:
        spark.createDataFrame(b, schema).write.mode("append").parquet(scratch + "/land")
        stream = spark.readStream.schema(schema).parquet(scratch + "/land")
        gate_stream(stream, scratch + "/fired", scratch + "/cp").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/fired").select("tenant_id", "firing_no", "update_id").collect())
    assert got == [(1, 1, 4), (2, 1, 6)]


def test_promote_copies_only_what_silver_lacks(spark, scratch):
    bronze, silver = scratch + "/bronze", scratch + "/silver"
    os.makedirs(bronze)
    os.makedirs(silver)
    for name, data in [("a.csv", b"1"), ("b.csv", b"2"), ("B.CSV", b"3"), ("notes.txt", b"4")]:
        with open(os.path.join(bronze, name), "wb") as f:
            f.write(data)
    with open(os.path.join(silver, "b.csv"), "wb") as f:
        f.write(b"other")
    manifest = {r.name: r.status for r in promote_files(spark, bronze, silver, scratch + "/m").collect()}
    assert manifest == {"a.csv": "landed"}
    assert open(os.path.join(silver, "a.csv"), "rb").read() == b"1"
    assert open(os.path.join(silver, "b.csv"), "rb").read() == b"other"
