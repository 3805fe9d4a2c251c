"""Results that must not depend on data size, on earlier runs or on what follows a value."""

import os

from pyspark.sql import functions as F

from tidelake.functions.columns import is_json, is_json_number_equal
from tidelake.plans import ingest, reports, updates
from tidelake.streaming.updates import late_update_counts, window_counts


def test_only_one_whole_json_value_counts(spark):
    cases = {'{"a":1}': True, '{"a":1} xyz': False, " 42 ": True, "42 abc": False, "42 43": False, "1,2": False, "1][1": False, "": False, None: False}
    frame = spark.createDataFrame([(x,) for x in cases], "v string")
    assert {r.v: r.ok for r in frame.select("v", is_json("v").alias("ok")).collect()} == cases
    equal = {r.v for r in frame.where(is_json_number_equal("v", 42)).collect()}
    assert equal == {" 42 "}


def test_a_rerun_returns_its_own_rows(spark, tables_dir, scratch):
    first, second = (reports.event_report_snapshot(spark, tables_dir, report_table=f"{scratch}/report").count() for _ in range(2))
    assert first == second and spark.read.parquet(f"{scratch}/report").count() == 2 * first
    first, second = (reports.report_response_load(spark, tables_dir, report_table=f"{scratch}/load").count() for _ in range(2))
    assert first == second


def test_landing_again_skips_every_name(spark, tables_dir, scratch):
    zone = f"file:{scratch}/zone"
    first = ingest.land_new_files(spark, tables_dir, zone_root=zone)
    landed = {r.name for r in first.where("status = 'landed'").collect()}
    assert landed and landed == set(os.listdir(f"{scratch}/zone"))
    assert {r.status for r in ingest.land_new_files(spark, tables_dir, zone_root=zone).collect()} == {"skipped"}
    named = [{(r.name, r.status) for r in ingest.named_ingest(spark, tables_dir, zone_root=f"{scratch}/named").collect()} for _ in range(2)]
    assert {s for _, s in named[1]} <= {"skipped"} and {n for n, _ in named[0]} == {n for n, _ in named[1]}


def test_replay_reads_no_file_bytes(spark, tables_dir):
    plan = ingest.named_ingest_replay(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "fetch_id" in plan and "content" not in plan


def test_file_scan_moves_no_bytes(spark, tables_dir):
    plan = ingest.scan_csv_files(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_replaced_days_without_rows_are_empty(spark, tables_dir):
    left = reports.write_partitioned_events(spark, tables_dir, "2024-03-01", "2024-03-02", keep_name="no such event")
    assert left.where("event_date between '2024-03-01' and '2024-03-02'").count() == 0 and left.count() > 0


def test_open_windows_are_counted(spark, scratch):
    notices = spark.range(20).select(F.timestamp_seconds(F.col("id") * 1200).alias("updated_ts"))
    notices.write.parquet(f"{scratch}/in")
    late_update_counts(spark.readStream.schema(notices.schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/log").awaitTermination()
    assert window_counts(spark, f"{scratch}/out").agg(F.sum("updates")).first()[0] == 20
