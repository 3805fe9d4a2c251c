"""Group near-duplicate texts by SimHash fingerprints.

Two fingerprints link if they differ in few bits. Cut into five blocks, such a pair agrees in
at least two whole blocks, so fingerprints are dealt to shards by each pair of blocks, and the
copies of one text count once. Each shard builds a BK-tree, whose children are keyed by their
distance to the parent, and follows only edges that the radius allows. A shard passes on one
link per fingerprint, however many neighbours it has; a few rounds of joins then make groups.
"""

from __future__ import annotations

from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.texts import with_text_column
from tidelake.session import read_table, work_dir

SHINGLE, RADIUS, SEED = 3, 3, 42
#: Bits of each block. Blocks - RADIUS of them are equal in any linked pair.
BLOCKS = (13, 13, 13, 13, 12)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    size = min(SHINGLE, len(words))
    ends = (starts + lengths - 1)[size - 1 :]
    n = len(ends)
    parts = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


class BKTree:
    """A tree of fingerprints; what lies below an edge has the edge's distance to the parent."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[tuple[int, list[tuple[int, int]]]] = []
        waiting = [(np.arange(len(points)), None)]
        while waiting:
            members, edge = waiting.pop()
            node, children = len(self.nodes), []
            self.nodes.append((int(members[0]), children))
            if edge is not None:
                edge[0].append((edge[1], node))
            rest = members[1:]
            if len(rest):
                far = np.bitwise_count(points[rest] ^ points[members[0]])
                waiting += [(rest[far == d], (children, int(d))) for d in np.unique(far)]

    def near(self, queries: np.ndarray, radius: int, known: np.ndarray) -> list[int]:
        """Points not yet ``known`` within ``radius`` of any of ``queries``."""
        found, waiting = [], [(0, queries)]
        while waiting:
            node, asked = waiting.pop()
            point, children = self.nodes[node]
            far = np.bitwise_count(asked ^ self.points[point]).astype(np.int64)
            if not known[point] and far.min() <= radius:
                found.append(point)
            for edge, child in children:
                left = asked[np.abs(far - edge) <= radius]
                if len(left):
                    waiting.append((child, left))
        return found


def linked_groups(points: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each distinct fingerprint, the position of its group's first one."""
    if len(points) == 2:
        return np.array([0, 0 if np.bitwise_count(points[0] ^ points[1]) <= radius else 1])
    tree, group = BKTree(points), np.full(len(points), -1)
    for first in range(len(points)):
        if group[first] < 0:
            group[first], front = first, [first]
            while front:
                front = tree.near(points[front], radius, group >= 0)
                group[front] = first
    return group


def shard_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints (distinct, column ``fp``) within the radius."""
    starts = np.cumsum([0, *BLOCKS[:-1]]).tolist()
    masks = [sum(((1 << BLOCKS[i]) - 1) << starts[i] for i in pair) for pair in combinations(range(len(BLOCKS)), len(BLOCKS) - RADIUS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)))

    def link(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                now = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pair", "bits", "fp")])
                held = now if held is None else np.concatenate([held, now], 1)
            if held is None or not held.shape[1]:
                continue
            cuts = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            ends = np.append(cuts, held.shape[1]) if batch is None else cuts
            begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            out = []
            several = ends - begins > 1
            for a, b in zip(begins[several].tolist(), ends[several].tolist()):
                points = held[2, a:b]
                first = linked_groups(points.view(np.uint64))
                other = first != np.arange(len(points))
                out.append(np.stack([points[other], points[first[other]]]))
            held = held[:, ends[-1] :] if len(ends) else held
            if out:
                a, b = np.concatenate(out, 1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = fingerprints.select("fp", F.explode(keys).alias("key")).select("key.pair", "key.bits", "fp")
    return dealt.repartition("pair", "bits").sortWithinPartitions("pair", "bits", "fp").mapInArrow(link, "a long, b long").distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): the least node of its component.

    Each round points all neighbours of a node to the least of them, first the larger ones,
    then the smaller ones, until nothing moves. Only minima are gathered per node, so a node with
    very many links is no burden. Rounds are kept in ``folder``.
    """
    spark, before, n = links.sparkSession, None, 0
    links.write.parquet(f"{folder}/0")
    while True:
        links = spark.read.parquet(f"{folder}/{n}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, n = now, n + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        small.write.parquet(f"{folder}/{n}")


def write_fingerprints(docs: DataFrame, keep: list[str], folder: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``fp``, the fingerprint of each text, kept in ``folder``."""
    with_text_column(docs, keep, "fp", "long", lambda: lambda texts: list(map(fingerprint, texts))).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def fingerprint_roots(each: DataFrame, folder: str) -> DataFrame:
    """``each`` (distinct fingerprints ``fp``; other columns stay) with ``root``, one fingerprint of its group."""
    roots = connected(shard_links(each.select("fp")), folder)
    return each.join(roots, each.fp == roots.node, "left").select(*each.columns, F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id reachable over links, for each of ``docs``.

    Null texts and texts without words have fingerprint 0 and are linked like any other. Null
    ids count as the largest; a group of nothing else has a null component_id.
    """
    marked = write_fingerprints(docs, ["doc_id"], f"{folder}/fingerprints")
    rooted = fingerprint_roots(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), f"{folder}/links")
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, folder: str) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the smallest doc_id, then text hash.

    Null ids count as the largest. Ids may repeat: a row is known by its id and its text's hash,
    and rows that share both are copies, of which one stays.
    """
    key = ["id", "hash"]
    keyed = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("hash"), "text", F.struct(*docs.columns).alias("row"))
    marked = write_fingerprints(keyed, key, f"{folder}/fingerprints")
    rooted = fingerprint_roots(marked.groupBy("fp").agg(F.min(F.struct(*key)).alias("first")), f"{folder}/links")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    # Copies go before the join, so that many of them with one key never meet in one task.
    return keyed.drop("text").dropDuplicates(key).join(firsts, key, "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"), work_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
