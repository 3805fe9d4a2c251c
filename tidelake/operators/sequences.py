"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A window partitioned by the key alone sends every row of a hot key (a crawler, a
busy tenant) to one task. Here each key's rows are first cut into ordered buckets
(for example hours of the ordering timestamp). Windows run per (key, bucket); a small
table with one summary row per (key, bucket) carries what a bucket needs from the
buckets before it: the previous row, or the greatest value so far. That table is
ordered per key with a window whose size is the number of buckets, not of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the key.

    Rows are ordered by ``order`` (must be total within a key); ``bucket`` must be
    non-decreasing along that order. The first row of a key gets nulls.
    """
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = df.withColumn("_bucket", bucket).select(
        "*",
        *[F.lag(c).over(w_in).alias(prefix + c) for c in carry],
        (F.row_number().over(w_in) == 1).alias("_first"),
        F.lead(F.lit(True)).over(w_in).isNull().alias("_last"),
    )
    # Only the ends of the buckets meet: the row before a bucket's first one is the last of the bucket before.
    w_ends = Window.partitionBy(*keys).orderBy("_bucket", F.desc("_first"))
    ends = local.where(F.col("_first") | F.col("_last")).select(
        *df.columns, *[F.lag(c).over(w_ends).alias(prefix + c) for c in carry], "_first"
    )
    inner = local.where(~F.col("_first")).select(*df.columns, *[prefix + c for c in carry])
    return inner.union(ends.where("_first").drop("_first"))


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str | Column,
    out: str,
    with_ties: bool = False,
) -> DataFrame:
    """Add ``out``: the inclusive running maximum of ``value`` along ``order`` per key.

    ``with_ties`` counts all rows that are equal in ``order``, not only those up to the own one.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_v", value if isinstance(value, Column) else F.col(value))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    w_in = w_in.rangeBetween(Window.unboundedPreceding, 0) if with_ties else w_in.rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.max("_v").over(w_in))
    totals = b.groupBy(*keys, "_bucket").agg(F.max("_v").alias("_t"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_bucket").alias("_kb"),
        F.max("_t").over(w_b).alias("_before"),
    )
    cond = [local[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [local["_bucket"] == offsets["_kb"]]
    joined = local.join(offsets, cond, "left")
    return joined.select(*df.columns, F.greatest(F.col("_before"), F.col("_local")).alias(out))
