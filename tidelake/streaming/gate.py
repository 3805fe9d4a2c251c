"""The all-inputs gate as a stream, with each tenant's state kept across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.gate import gate_rows, gate_states, gate_transitions


def gate_stream(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    inputs: Sequence[str] = ("feed_a", "feed_b"),
    order: Sequence[str] = ("arrived_ts", "update_id"),
) -> StreamingQuery:
    """Fire once per tenant each time every input changed since the last firing.

    Firings go to the table ``sink`` (tenant_id, firing_no, update_id, and the ``batch`` that found
    them). Each micro-batch leaves the state of all tenants beside the checkpoint, where the next one
    finds it, so a restart between an A and its B still fires. A repeated micro-batch replaces what it
    wrote. Rows are taken in arrival order within a micro-batch; no row is dropped as late, and a
    tenant with very many rows is spread out by hours.
    """
    columns = list(dict.fromkeys(["tenant_id", "dataset", "update_id", *order]))
    gate = dict(key="tenant_id", input_col="dataset", inputs=inputs, order=order, bucket=F.date_trunc("hour", order[0]))
    states = checkpoint.rstrip("/") + "_states"

    def per_batch(batch: DataFrame, number: int) -> None:
        spark, found = batch.sparkSession, gate_transitions(batch, **gate)
        if number:
            # A state from before is a transition that leads to itself from everywhere, ahead of all others.
            before = spark.read.parquet(f"{states}/{number - 1}")
            every = [F.array_repeat(c, (1 << len(inputs)) - 1).alias(to) for c, to in (("left", "leaves"), ("left_fired", "fires"))]
            found = found.unionByName(before.select("key", F.lit(None).cast("timestamp").alias("bucket"), *every))
        passed = gate_states(found).persist()
        fired = gate_rows(batch, passed.where(F.col("bucket").isNotNull()), **gate)
        fired.select("tenant_id", "firing_no", "update_id").write.mode("overwrite").parquet(f"{sink}/batch={number}")
        last = passed.groupBy("key").agg(F.max_by(F.struct("left", "left_fired"), F.coalesce("bucket", F.lit("0001-01-01").cast("timestamp"))).alias("last"))
        last.select("key", "last.*").write.mode("overwrite").parquet(f"{states}/{number}")
        passed.unpersist()

    return (
        updates.select(*columns).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
