import datetime as dt

from pyspark.sql import functions as F

from tidelake.functions import file_basename, is_json_number_equal, is_top_level_csv, page_numbers, sync_stamp
from tidelake.operators.events import dedupe_deliveries, filter_date_range


def test_json_number_equal(spark):
    values = ["42", "42.0", "4.2e1", "42 ", " 42", '"42"', "[42]", "true", "null", None, "not json",
              "43", "042", '{"v": 42}', "-42", "42.00000000000000000001"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", is_json_number_equal("v", 42).alias("t")).collect())
    assert {v for v, t in got.items() if t} == {"42", "42.0", "4.2e1", "42 ", " 42"}


def test_page_numbers(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (20,), (21,), (None,)], "n int")
    got = [r[0] for r in df.select(page_numbers("n")).collect()]
    assert got == [[], [], [1], [1], [1, 2], None]


def test_basename_and_candidates(spark):
    names = ["a.csv", "B.CSV", "sub/nested.csv", "../escape.csv", ".h.csv", "_u.csv",
             "with space.csv", "README.md", "dir/", "back\\slash.csv"]
    df = spark.createDataFrame([(n,) for n in names], "m string")
    rows = df.select("m", file_basename("m").alias("b"), is_top_level_csv("m").alias("c")).collect()
    base = {r.m: r.b for r in rows}
    assert base["sub/nested.csv"] == "nested.csv" and base["../escape.csv"] == "escape.csv"
    assert base["dir/"] == "" and base["back\\slash.csv"] == "back\\slash.csv"
    assert {r.m for r in rows if r.c} == {"a.csv", "_u.csv", "with space.csv", "back\\slash.csv"}


def test_sync_stamp_drops_fraction(spark):
    got = spark.range(1).select(sync_stamp("2024-06-30 23:59:59.987654")).first()[0]
    assert got == "2024-06-30 23:59:59"


def test_date_range_is_inclusive_of_the_whole_end_day(spark):
    ts = [dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 4, 1, 0, 0, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, ts timestamp")
    kept = {r.i for r in filter_date_range(df, "ts", "2024-03-01", "today", "2024-03-31 12:00:00").collect()}
    assert kept == {0, 2}


def test_date_filter_reaches_the_parquet_scan(spark, tables_dir):
    ev = spark.read.parquet(f"{tables_dir}/web_events.parquet")
    plan = filter_date_range(ev, "event_ts", "2024-03-01", "2024-03-31")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan


def test_dedupe_keeps_first_received_and_breaks_ties(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t, "b"), (1, t, "a"), (1, t + dt.timedelta(hours=1), "0"), (2, t, None), (2, t, "x")]
    df = spark.createDataFrame(rows, "event_id long, received_ts timestamp, name string")
    out = {r.event_id: (r.name, r.deliveries) for r in dedupe_deliveries(df, count_as="deliveries").collect()}
    assert out == {1: ("a", 3), 2: (None, 2)}
    again = dedupe_deliveries(dedupe_deliveries(df), count_as="deliveries").collect()
    assert all(r.deliveries == 1 for r in again)
