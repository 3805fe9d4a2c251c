"""Find what conversations share from their beginning: a trie of their turns, one row per node.

Each conversation becomes a path of turn ids. The paths lie in a burst trie: a container holds all
paths below its head, and one that holds too many is burst by its paths' next turn. A container is
thus burst exactly if too many paths share its head, so one count over all beginnings settles every
burst at once. The containers that remain are dealt out, sorted and swept: neighbours in order show
where a path leaves the one before, and what is left behind is a finished node.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.llm.tokens import rows

#: Bytes of a turn id.
ID = 16
#: Paths that a container holds before it is burst, at least, and the most heads that bursting leaves.
LEAST_PATHS, MOST_HEADS = 100, 100_000
#: Conversations whose ids are joined at once: those whose ids share all but the last digits.
ID_RANGE = 100_000
NOTHING = hashlib.sha256().hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its ``path`` and ``chars``.

    The path holds 16 bytes for each turn, equal for equal role and text; ``chars`` has the texts'
    lengths. Turns are ordered by ``turn``, null first, then by role and text. A null role or text
    is an empty one. Rows without conv_id belong to no conversation.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    turn = F.struct(place.alias("place"), F.md5(F.concat(F.md5("role"), F.col("text"))).alias("id"), F.char_length("text").alias("chars"))
    held = said.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return held.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.chars").alias("chars"))


def merge_copies(paths: DataFrame) -> DataFrame:
    """Each distinct path once: its smallest conv_id, how many conversations it has, and a digest of their ids.

    Ids are joined range by range before copies of a path meet, so that a path which very many
    conversations have is digested from few rows, one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = paths.groupBy(F.md5("path").alias("key"), F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), ids.alias("ids"), F.first("path").alias("path"), F.first("chars").alias("chars"))

    def merge(batches):
        merged = _merged(rows(batches, "key", "conv_id", "copies", "ids", "path", "chars"))
        while part := list(islice(merged, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), (pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()))], ["path", "chars", "conv_id", "copies", "ends"])

    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(merge, "path binary, chars array<int>, conv_id long, copies long, ends string")


def _merged(ranges):
    last = None
    for key, conv_id, n, ids, path, chars in ranges:
        if key != last:
            if last is not None:
                yield *found, copies, digest.hexdigest()
            last, found, copies, digest = key, (path, chars, conv_id), 0, hashlib.sha256()
        digest.update(("," * bool(copies) + ids).encode())
        copies += n
    if last is not None:
        yield *found, copies, digest.hexdigest()


def beginnings(path: bytes) -> list[bytes]:
    """A digest of each beginning of ``path``, from the empty one to the whole."""
    now, found = hashlib.md5(), []
    for at in range(0, len(path) + 1, ID):
        found.append(now.digest())
        now.update(path[at : at + ID])
    return found


def burst_heads(paths: DataFrame) -> DataFrame:
    """The beginnings that so many paths share that their containers are burst; at most ``MOST_HEADS``.

    ``head`` and ``parent`` are digests of the beginning and of the one a turn shorter.
    """
    turns = paths.agg(F.sum(F.length("path") / ID + 1)).first()[0] or 0
    most = max(LEAST_PATHS, turns // MOST_HEADS + 1)

    def explode(batches):
        for path, chars, conv_id, copies in rows(batches, "path", "chars", "conv_id", "copies"):
            heads, n = beginnings(path), len(chars) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(heads), pa.array([None, *heads[:-1]], pa.binary()), pa.array(range(n), pa.int64()), pa.array([0, *chars], pa.int64()), pa.array([conv_id] * n, pa.int64()), pa.array([copies] * n, pa.int64())],
                ["head", "parent", "depth", "chars", "conv_id", "copies"])

    each = paths.mapInArrow(explode, "head binary, parent binary, depth long, chars long, conv_id long, copies long")
    return each.groupBy("head", "parent", "depth", "chars").agg(F.count("*").alias("paths"), F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs")).where(F.col("paths") > most).drop("paths")


def shared_turns(path: bytes, other: bytes) -> int:
    """How many turns two paths have in common from their beginning."""
    return len(os.path.commonprefix([path, other])) // ID


class Node:
    """A node that is being swept. Finished children wait for its smallest conversation to be known."""

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars, self.ends, self.waiting = depth, chars, NOTHING, []
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0

    def join(self, conv_id: int, copies: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += copies

    def close(self, parent: Node | None) -> list[tuple]:
        """Rows of the children, which are complete now; this node's own counts go to ``parent``."""
        self.n_leaves += not self.n_children
        self.saved += (self.n_convs - 1) * self.chars
        done = [(c.conv_id, c.depth, self.conv_id, c.n_convs, c.n_children, c.n_leaves, c.saved, c.ends, None) for c in self.waiting]
        self.waiting = []
        if parent:
            parent.join(self.conv_id, self.n_convs)
            parent.n_children, parent.n_leaves, parent.saved = parent.n_children + 1, parent.n_leaves + self.n_leaves, parent.saved + self.saved
            parent.waiting.append(self)
        return done


def sweep(paths):
    """Node rows from (container, parent, depth of the container's top, path, chars, conv_id, copies, ends) in order."""
    held, open_nodes, before, above = None, [], b"", None

    def leave(depth: int):
        while open_nodes and open_nodes[-1].depth > depth:
            node = open_nodes.pop()
            yield from node.close(open_nodes[-1] if open_nodes else None)
            if not open_nodes:
                yield node.conv_id, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends, above

    for container, parent, top, path, chars, conv_id, copies, ends in paths:
        if container != held:
            yield from leave(-1)
            held, above, common = container, parent, top - 1
        else:
            common = shared_turns(path, before)
            yield from leave(common)
        open_nodes += [Node(depth, chars[depth - 1] if depth else 0) for depth in range(common + 1, len(chars) + 1)]
        open_nodes[-1].join(conv_id, copies)
        open_nodes[-1].ends, before = ends, path
    yield from leave(-1)


def swept_containers(paths: DataFrame, heads: DataFrame) -> DataFrame:
    """Sweep every container below ``heads`` into nodes; ``above`` is the head over a container's top, else null."""
    burst = paths.sparkSession.sparkContext.broadcast({bytes(r[0]) for r in heads.select("head").collect()})

    def deal(batches):
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                each = beginnings(path)
                top = next((d for d, x in enumerate(each) if x not in burst.value), None)
                found.append((None, None, None) if top is None else (each[top], each[top - 1] if top else None, top))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(zip(*found), (pa.binary(), pa.binary(), pa.int64()))), *batch.columns], ["container", "parent", "top", *batch.schema.names])

    def run(batches):
        nodes = sweep(rows(batches, "container", "parent", "top", "path", "chars", "conv_id", "copies", "ends"))
        while part := list(islice(nodes, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), (*[pa.int64()] * 7, pa.string(), pa.binary()))], [*(x.split()[0] for x in NODE.split(", ")), "above"])

    columns = ["path", "chars", "conv_id", "copies", "ends"]
    dealt = paths.select(*columns).mapInArrow(deal, "container binary, parent binary, top long, path binary, chars array<int>, conv_id long, copies long, ends string")
    return dealt.where("container is not null").repartition("container").sortWithinPartitions("container", "path").mapInArrow(run, f"{NODE}, above binary")


def head_nodes(heads: DataFrame, nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes of ``heads``: their counts come up from the containers and heads below them."""
    below = nodes.where("above is not null").groupBy("above").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
    ends = paths.select(F.unhex(F.md5("path")).alias("head"), "ends")
    known = heads.join(below.withColumnRenamed("above", "head"), "head", "left").join(ends, "head", "left")

    def climb(batches):
        found = {r[0]: list(r[1:]) for r in rows(batches, "head", "parent", "depth", "conv_id", "n_convs", "chars", "n_children", "n_leaves", "saved", "ends")}
        more = defaultdict(lambda: [0, 0, 0])
        out = []
        for head, (parent, depth, conv_id, n_convs, chars, children, leaves, saved, end) in sorted(found.items(), key=lambda x: -x[1][1]):
            own = [(a or 0) + b for a, b in zip((children, leaves, saved), more.pop(head, (0, 0, 0)))]
            own[2] += (n_convs - 1) * chars
            if parent is not None:
                more[parent] = [a + b for a, b in zip(more[parent], (1, *own[1:]))]
            out.append((conv_id, depth, found[parent][2] if parent is not None else None, n_convs, *own, end or NOTHING))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (*[pa.int64()] * 7, pa.string()))], [x.split()[0] for x in NODE.split(", ")])

    return known.coalesce(1).mapInArrow(climb, NODE)


def prefix_trie(paths: DataFrame, folder: str) -> DataFrame:
    """The trie of ``paths`` (conv_id, path, chars), one row per node.

    A node stands for the conversations that begin with the same ``depth`` turns, the root for all
    of them, those without turns included. ``conv_id`` is the smallest of them, ``n_convs`` their
    number; ``parent_conv_id`` is the parent's conv_id, null for the root. ``n_leaves`` counts the
    childless nodes at and below a node. ``saved_tokens`` is what storing shared turns once saves
    there: each node's (n_convs - 1) times the length of its last text. ``ends_sha256`` digests the
    comma-joined ids, in ascending order, of conversations that end at the node. No conversations
    give no nodes. ``folder`` takes intermediate results. One task holds the turn ids of a
    conversation, 16 bytes each, at once.
    """
    spark = paths.sparkSession
    merge_copies(paths).write.parquet(f"{folder}/paths")
    merged = spark.read.parquet(f"{folder}/paths")
    burst_heads(merged).write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads")
    swept_containers(merged, heads).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    above = heads.select(F.col("head").alias("above"), F.col("conv_id").alias("_parent"))
    joined = nodes.join(F.broadcast(above), "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    names = [x.split()[0] for x in NODE.split(", ")]
    return joined.select(*names).unionByName(head_nodes(heads, nodes, merged))


def conversation_trie(turns: DataFrame, folder: str) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text); see ``prefix_trie``."""
    return prefix_trie(conversation_paths(turns), folder)
