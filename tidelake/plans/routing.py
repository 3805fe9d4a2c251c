"""Branch routing of values pushed by workflow tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import event_date, is_json_number_equal
from ..session import ensure_utc, read_table


def route_rows(df: DataFrame, condition, then: str, otherwise: str, out: str = "route") -> DataFrame:
    """Add ``out``: ``then`` where ``condition`` holds, else ``otherwise`` (null too)."""
    return df.withColumn(out, F.when(F.coalesce(condition, F.lit(False)), then).otherwise(otherwise))


def routed_values(
    spark: SparkSession, tables_dir: str, task: str = "t1", key: str = "my_key", target: int = 42
) -> DataFrame:
    ensure_utc(spark)
    tv = read_table(spark, tables_dir, "task_values")
    pushed = tv.where((F.col("task_name") == task) & (F.col("value_key") == key))
    return route_rows(pushed, is_json_number_equal("value_json", target), "t2", "t3")


def task_value_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each pushed value to 't2' when it is a JSON number equal to 42, else 't3'."""
    return routed_values(spark, tables_dir).select("run_id", "route")


def route_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values routed each way per workflow and UTC push date."""
    return routed_values(spark, tables_dir).groupBy(
        "dag_name", event_date("pushed_ts").alias("push_date")
    ).agg(
        F.count_if(F.col("route") == "t2").alias("to_t2"),
        F.count_if(F.col("route") == "t3").alias("to_t3"),
    )
