"""Consume text datasets incrementally and count update notices by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.files import latest_by


def consume_updates(spark: SparkSession, source_root: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Emit every new line of the text datasets under ``source_root`` exactly once.

    Datasets are the ``dataset=<name>`` folders written by ``append_text``. The file
    sink commits through the checkpoint, so a rerun after a failure repeats nothing.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n").load(source_root + "/*")
    # The path is a URI: a blank in a dataset's name stands there as %20, a plus as itself.
    folder = F.regexp_extract(F.col("_metadata.file_path"), "dataset=([^/]+)/", 1)
    dataset = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    out = lines.select(dataset.alias("dataset"), F.col("value").alias("line"))
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def late_update_counts(
    updates: DataFrame, sink: str, checkpoint: str, window: str = "1 hour", delay: str = "2 hours"
) -> StreamingQuery:
    """Notices per event-time window of ``updated_ts``; notices later than ``delay``
    behind the latest event time seen are dropped. Each micro-batch publishes the windows it
    changed, so ``window_counts`` also knows those still open when the stream stops."""
    counts = (
        updates.withWatermark("updated_ts", delay)
        .groupBy(F.window("updated_ts", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("updates"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "updates")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of each window that ``late_update_counts`` published."""
    return latest_by(spark.read.parquet(sink), ["window_start", "window_end"], ["batch"]).drop("batch")
