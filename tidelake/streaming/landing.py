"""Daily landing of new archive CSV files as a stream over fetch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.archives import run_winners
from ..sinks.files import land_and_record
from ..sources.files import path_exists


def _landed_before(spark: SparkSession, landed_root: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, landed_root):
        return None
    return spark.read.parquet(landed_root).where(F.col("batch_id") < batch_id).select("name")


def land_new_runs(
    runs: DataFrame, existing: DataFrame, zone_root: str, landed_root: str, checkpoint: str
) -> StreamingQuery:
    """For each micro-batch of fetch runs, land the candidate names nobody holds yet.

    A name lands in the first run of the batch (fetched_ts, then fetch_id) offering it,
    unless the zone listing ``existing`` or an earlier batch already has it. Landed
    names are recorded per batch id with overwrite, so a replayed batch records the
    same rows again instead of adding more, and the file writer never overwrites.
    """
    spark = runs.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        winners = run_winners(batch.drop("content"))
        row = F.struct("fetch_id", "ref", "ordinal", "fetched_ts")
        first = winners.groupBy("name").agg(F.min_by(row, F.struct("fetched_ts", "fetch_id")).alias("first")).select("name", "first.*")
        fresh = first.join(existing, "name", "left_anti")
        before = _landed_before(spark, landed_root, batch_id)
        if before is not None:
            fresh = fresh.join(before, "name", "left_anti")
        # Only now that the names are chosen are their bytes fetched.
        held = batch.select("fetch_id", "ordinal", F.col("member").alias("name"), "content")
        files = fresh.join(held, ["fetch_id", "ordinal", "name"])
        staged = f"{landed_root}_manifests/batch_id={batch_id}"
        landed = land_and_record(files.select("name", "content"), zone_root, staged)
        fresh.join(landed.select("name", "length"), "name").write.mode("overwrite").parquet(f"{landed_root}/batch_id={batch_id}")

    return (
        runs.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
