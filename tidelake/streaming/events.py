"""Running distinct-event counts per event name over an arriving event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Seen ids are kept on the executors' disks, and each micro-batch saves only what it changed. In memory, each would copy them all.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def running_event_counts(events: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``event_name, total_events`` current in ``table``.

    Repeated deliveries are dropped against every (event id, name) seen so far (kept
    in the state store), so a redelivery days later counts nothing and the totals equal
    a distinct-id count per name. After each micro-batch
    the complete counts overwrite ``table``, which makes a replayed batch harmless. A checkpoint
    keeps the kind of state store that it began with.
    """
    counts = (
        events.select("event_id", "event_name")
        .dropDuplicates(["event_id", "event_name"])
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("total_events"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    # A stream takes its settings from the session when it starts; other streams keep theirs.
    conf = events.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE}
    try:
        for name, value in STATE.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
