"""Jobs over producer update notices: text datasets, the both-inputs gate, status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.gate import gate_firings
from ..session import ensure_utc, read_table, work_dir
from ..sinks.tables import merge_new
from ..sinks.text import append_text
from ..sources.text import read_text_dataset as read_text

# The gate's two inputs.
GATE_INPUTS = ("feed_a", "feed_b")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "dataset_updates")


def build_text_datasets(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Append every update's line to its dataset, in two appends (even, then odd ids)."""
    up = _updates(spark, tables_dir)
    even = F.col("update_id") % 2 == 0
    for part in (even, ~even):
        append_text(up.where(part), root)


def producer_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each update as one line of its dataset; return every stored line."""
    root = work_dir(spark, "text_datasets") + "/datasets"
    build_text_datasets(spark, tables_dir, root)
    return read_text(spark, root).select("dataset", F.col("value").alias("line"))


def read_text_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text dataset: lines, empty lines and characters over every appended part."""
    root = work_dir(spark, "text_datasets") + "/datasets"
    build_text_datasets(spark, tables_dir, root)
    return read_text(spark, root).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.sum(F.char_length("value")).cast("bigint").alias("chars"),
    )


def all_inputs_updated_gate(spark: SparkSession, tables_dir: str, bucket_unit: str = "hour") -> DataFrame:
    """Per tenant, fire each time both inputs changed since the previous firing."""
    up = _updates(spark, tables_dir).select("tenant_id", "dataset", "update_id", "arrived_ts")
    fired = gate_firings(
        up, "tenant_id", "dataset", GATE_INPUTS, ["arrived_ts", "update_id"],
        F.date_trunc(bucket_unit, F.col("arrived_ts")),
    )
    return fired.select("tenant_id", "firing_no", "update_id", "arrived_ts")


def summarize_notices(batch: DataFrame) -> DataFrame:
    """Per tenant and dataset: newest notice, notice count and last arrival of a batch."""
    return batch.groupBy("tenant_id", "dataset").agg(
        F.max(F.struct("updated_ts", "update_id", "producer")).alias("latest"),
        F.count(F.lit(1)).alias("updates"),
        F.max("arrived_ts").alias("last_arrived_ts"),
    )


def merge_status(status: DataFrame | None, summary: DataFrame) -> DataFrame:
    """Upsert a batch summary into the status table by tenant and dataset.

    The newest update is chosen by (updated_ts, update_id), so a late notice never
    replaces a newer one whatever order batches arrive in.
    """
    both = summary if status is None else status.unionByName(summary)
    return both.groupBy("tenant_id", "dataset").agg(
        F.max("latest").alias("latest"),
        F.sum("updates").alias("updates"),
        F.max("last_arrived_ts").alias("last_arrived_ts"),
    )


def dataset_latest_update(spark: SparkSession, tables_dir: str, status_table: str | None = None) -> DataFrame:
    """Status table of each tenant's datasets.

    The notices that ``status_table`` (a fresh one unless given) lacks are merged in one pass,
    which rewrites only the status table: one row per tenant and dataset.
    """
    target = status_table or work_dir(spark, "status")
    status = merge_new(_updates(spark, tables_dir), target, "update_id", "arrived_ts",
                       lambda now, new, _: merge_status(now, summarize_notices(new)))
    return status.select(
        "tenant_id", "dataset", F.col("latest.update_id").alias("update_id"),
        F.col("latest.updated_ts").alias("updated_ts"), F.col("latest.producer").alias("producer"),
        "updates", "last_arrived_ts",
    )
