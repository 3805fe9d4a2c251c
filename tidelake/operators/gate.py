"""A gate that fires once every input has changed since its previous firing.

Per key, rows arrive in order; the state is the set of inputs seen since the last firing. A row adds
its input; when the set holds every input the gate fires on that row and the set empties. Repeated
updates of one input count once: A A A never fires, A A B B fires once, A B B A fires twice.

A key's rows are cut into buckets of time, which are read in parallel, twice. First each bucket tells
what it does to the gate from every state the gate may be in: the state it leaves, and how often the
gate fires. Such transitions, one a bucket, are all that has to be gone through in order. They tell
the state in which each bucket begins, so that its firings can be found in the second reading.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows sent to Spark at once.
SLICE = 10_000


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, SLICE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _bits(input_col: str, inputs: Sequence[str]) -> Column:
    """Each input as a bit, so that a set of inputs is a number; null for other values."""
    return F.create_map(*[F.lit(x) for i, name in enumerate(inputs) for x in (name, 1 << i)])[F.col(input_col)]


def gate_transitions(updates: DataFrame, key: str, input_col: str, inputs: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """One row per key and bucket: ``leaves`` and ``fires``, by the state that the bucket begins in."""
    if len(set(inputs)) != len(inputs) or len(inputs) < 2:
        raise ValueError("the gate takes two or more distinct inputs")
    full = (1 << len(inputs)) - 1
    rows = updates.where(F.col(input_col).isin(*inputs)).select(
        F.col(key).alias("key"), bucket.alias("bucket"), F.struct(*order).alias("at"), _bits(input_col, inputs).alias("bit"))
    empty = rows.select("key", "bucket", F.lit(None).cast("array<int>").alias("leaves"), F.lit(None).cast("array<bigint>").alias("fires"))
    schema = to_arrow_schema(empty.schema)

    def summed(batches):
        held, leaves, fires = None, None, None
        for batch in batches:
            for key_, bucket_, bit in zip(*(batch.column(c).to_pylist() for c in ("key", "bucket", "bit"))):
                if (key_, bucket_) != held:
                    if held is not None:
                        yield *held, leaves, fires
                    held, leaves, fires = (key_, bucket_), list(range(full)), [0] * full
                for begun, state in enumerate(leaves):
                    if state | bit == full:
                        leaves[begun] = 0
                        fires[begun] += 1
                    else:
                        leaves[begun] = state | bit
        if held is not None:
            yield *held, leaves, fires

    ordered = rows.repartition("key", "bucket").sortWithinPartitions("key", "bucket", "at").drop("at")
    return ordered.mapInArrow(lambda batches: _batches(summed(batches), schema), empty.schema)


def gate_states(transitions: DataFrame) -> DataFrame:
    """The gate's state and firings so far (``state``, ``fired``) before each bucket, and after it (``left``, ``left_fired``)."""
    empty = transitions.select("key", "bucket", *[F.lit(0).cast(t).alias(c) for c, t in (("state", "int"), ("fired", "long"), ("left", "int"), ("left_fired", "long"))])
    schema = to_arrow_schema(empty.schema)

    def passed(batches):
        held, state, fired = (), 0, 0
        for batch in batches:
            for key, bucket, leaves, fires in zip(*(batch.column(c).to_pylist() for c in ("key", "bucket", "leaves", "fires"))):
                if held != (key,):
                    held, state, fired = (key,), 0, 0
                after = leaves[state], fired + fires[state]
                yield key, bucket, state, fired, *after
                state, fired = after

    ordered = transitions.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("bucket"))
    return ordered.mapInArrow(lambda batches: _batches(passed(batches), schema), empty.schema)


def gate_rows(updates: DataFrame, states: DataFrame, key: str, input_col: str, inputs: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """The rows on which the gate fires, with ``firing_no``, given the ``states`` in which buckets begin."""
    full = (1 << len(inputs)) - 1
    row = F.struct(*updates.columns)
    rows = updates.where(F.col(input_col).isin(*inputs)).select(
        F.col(key).alias("key"), bucket.alias("bucket"), F.struct(*order).alias("at"), _bits(input_col, inputs).alias("bit"), F.lit(None).cast("long").alias("fired"), row.alias("row"))
    # A bucket's state goes before its rows: its place is null.
    begin = states.select("key", "bucket", F.lit(None).cast(rows.schema["at"].dataType).alias("at"), F.col("state").alias("bit"), "fired", F.lit(None).cast(rows.schema["row"].dataType).alias("row"))

    def fire(batches):
        state, fired = 0, 0
        for batch in batches:
            numbers = []
            for bit, before in zip(batch.column("bit").to_pylist(), batch.column("fired").to_pylist()):
                number = None
                if before is not None:
                    state, fired = bit, before
                elif state | bit == full:
                    state, fired = 0, fired + 1
                    number = fired
                else:
                    state |= bit
                numbers.append(number)
            found = pa.array(numbers, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "firing_no"]).filter(found.is_valid())

    ordered = rows.unionByName(begin).repartition("key", "bucket").sortWithinPartitions("key", "bucket", F.asc_nulls_first("at")).select("bit", "fired", "row")
    fired = ordered.mapInArrow(fire, rows.select("row", F.lit(0).alias("firing_no")).schema)
    return fired.select("row.*", "firing_no")


def gate_firings(updates: DataFrame, key: str, input_col: str, inputs: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """Rows on which the gate fires, with ``firing_no`` (from 1 per key).

    ``order`` must be total within a key, and ``bucket`` must not decrease along it.
    """
    states = gate_states(gate_transitions(updates, key, input_col, inputs, order, bucket))
    return gate_rows(updates, states, key, input_col, inputs, order, bucket)
