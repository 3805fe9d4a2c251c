"""Place documents in shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the document's id and the child's name, scaled
by its weight, and the least one wins. A child's draws depend on nothing else, so a change of
weights moves documents only below the nodes whose children changed: a shard that joins a rack
takes documents from that rack, into itself, and no other document moves.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.session import read_table

ROOT = ""
SLOT_GROUPS = 1024

#: The children of each node: name and weight. Names of shards are their numbers.
Tree = dict[str, list[tuple[str, float]]]


def even_tree(shards: int, regions: int = 2, racks: int = 4) -> Tree:
    """``shards`` dealt in turn to the racks of each region; racks keep their weight as they fill."""
    tree: Tree = {ROOT: [(f"region-{r}", 1.0) for r in range(regions)]}
    names = [f"region-{r}/rack-{k}" for r in range(regions) for k in range(racks)]
    for r in range(regions):
        tree[f"region-{r}"] = [(n, 1.0) for n in names[r * racks : (r + 1) * racks]][: max(0, shards - r * racks)]
    for i, name in enumerate(names):
        if members := [(str(s), 1.0) for s in range(i, shards, len(names))]:
            tree[name] = members
    tree[ROOT] = [x for x in tree[ROOT] if tree[x[0]]]
    return tree


def shard_of(key: Column, tree: Tree, levels: int = 3) -> Column:
    """The shard number of ``key``; a null key is placed like any other."""
    children = F.create_map(*chain.from_iterable(
        (F.lit(node), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in below)))
        for node, below in tree.items()
    ))

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit(ROOT)
    for _ in range(levels):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return node.cast("int")


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without a gap, as ``slot``.

    A shard's rows are numbered in ``SLOT_GROUPS`` groups by the hash of ``order``, each after
    the groups before it, so no task sorts a whole shard.
    """
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(SLOT_GROUPS)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_group").count().select("shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(*order))
    return rows.withColumn("_place", place).join(starts, ["shard", "_group"]).withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_group", "_place", "_start")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The shard and slot of each of ``docs`` (doc_id, text), and its shard with one shard more.

    ``size`` is the text's length in UTF-8 plus 16 bytes for the record; a null text has none.
    Rows that share a doc_id share a shard and get slots of their own.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), even_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"),
    )
    return with_slots(sized, ["doc_id", "text_crc32", "size"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 40)
