"""Remove long strings that an earlier document holds already.

Texts are copied once into sequential files of compressed blocks; after that only hashes and a few
strings travel. Every 50-byte string has an anchor, the 20 bytes in it with the least hash, so
equal strings share an anchor wherever they are. A segment is a run of consecutive strings with
one anchor. Where all segments of an anchor are copies, the smallest document keeps its own.
Where they differ, one copy of each is sent to the anchor's task. There the collection's
Burrows-Wheeler transform is built column by column: each round inserts one symbol of every
segment, at the rank that the last one implies. That leaves equal strings next to each other,
and the smallest document among them keeps its copy. Anchors with very many different segments would
fill a task, so theirs are compared string by string, each known by its hash, all over the cluster.
Blocks send those hashes packed, once for each string that they hold.
"""

from __future__ import annotations

import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.storage import open_store
from tidelake.llm.tokens import rows
from tidelake.session import read_table, work_dir

LENGTH, ANCHOR = 50, 20
#: Bytes of texts in a block and of those searched for anchors at once, anchors that meet in one task, segments sorted together.
BLOCK, CHUNK, TASK_ANCHORS, COLLECTION = 4_000_000, 60_000, 2_000_000, 1024
#: Different segments of one anchor that a task sorts; those of others are compared string by string.
CROWD = 4096
LAST = (1 << 63) - 1
INDEX = "block long, file string, offset long, length long, size long"
COMPARED = "block long, codes binary, leasts binary, crowds binary, places binary, anchor long, code long, least long, most long, place long, send boolean"
LEFT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)


def sixteens(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of 16 bytes."""
    mixed = _BYTES[data]
    for k in range(4):  # of 2, 4, 8 and 16 bytes
        mixed = mixed[: -(1 << k)] * _ODD[k] + mixed[1 << k :]
    return mixed


def codes_of(sixteen: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each segment whose strings start from ``first`` to ``last``."""
    code = (last - first).astype(np.uint64)
    for at in (first, first + 16, first + 32, last + 18, last + 34):  # these 16 bytes cover the segment
        code = (code + sixteen[at.astype(np.int64)]) * _ODD[1]
        code ^= code >> np.uint64(31)
    return code.astype(np.int64)


def each_start(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All starts from ``first`` to ``last`` of each run, and the run that each is of."""
    many = last - first + 1
    run = np.repeat(np.arange(len(many)), many)
    return np.arange(len(run)) - np.repeat(np.cumsum(many) - many - first, many), run


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of each run of strings with one anchor, the anchor's 40-bit hash, and hashes of all 16 bytes."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    sixteen = sixteens(data)
    whole = sixteen[: 16 - ANCHOR] * _ODD[4] + sixteen[ANCHOR - 16 :]
    whole ^= whole >> np.uint64(29)
    whole *= _ODD[0]
    least = whole >> np.uint64(24) << np.uint64(24) | np.arange(len(whole), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(least) - width + span], least[width - span :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return first, np.append(first[1:], len(least)) - 1, (least[first] >> np.uint64(24)).astype(np.int64), sixteen


def met(anchor: np.ndarray, tasks: int) -> np.ndarray:
    """What tells anchors apart where they meet: their task and 32 bits."""
    return (anchor >> 8) % tasks << 32 | anchor & 0xFFFFFFFF


def runs_by_piece(found: list, data: np.ndarray, crowds: np.ndarray, tasks: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that lie within one piece: piece, first and last start, anchor, and a hash of the segment."""
    ends = np.cumsum([len(x[2]) for x in found])
    first, last, anchor, sixteen = anchored_runs(data)
    piece = np.searchsorted(ends, first, "right")
    cuts = piece != np.searchsorted(ends, last, "right")
    if cuts.any():  # a run goes on in the next piece: it is cut there
        more = [(p, ends[p - 1], b, a) for f, b, a in zip(first[cuts], last[cuts], anchor[cuts]) for p in range(int(np.searchsorted(ends, f, "right")) + 1, int(np.searchsorted(ends, b, "right")) + 1)]
        extra = np.array(more, np.int64).T
        piece, first, last, anchor = (np.concatenate([x, y]) for x, y in zip((piece, first, last, anchor), extra))
    last = np.minimum(last, ends[piece] - LENGTH)
    good = last >= first
    piece, first, last, anchor = piece[good], first[good], last[good], anchor[good]
    if len(crowds):
        apart = np.isin(met(anchor, tasks), crowds)
        start, run = each_start(first[apart], last[apart])
        piece, anchor = (np.concatenate([c[~apart], c[apart][run]]) for c in (piece, anchor))
        first, last = (np.concatenate([c[~apart], start]) for c in (first, last))
    return piece, first, last, anchor, codes_of(sixteen, first, last)


def runs_of(texts: list[bytes], crowds: np.ndarray = np.zeros(0, np.int64), tasks: int = 1) -> tuple[np.ndarray, ...]:
    """All runs of the texts: text, first and last start in it, anchor, and a hash of the segment.

    Each string of an anchor in ``crowds`` is a run by itself.
    """
    out, found, size = [], [], 0
    pieces = ((i, at, text[at : at + CHUNK + LENGTH - 1]) for i, text in enumerate(texts) for at in range(0, len(text) - LENGTH + 1, CHUNK))
    for piece in chain(pieces, [None]):
        if piece:
            found.append(piece)
            size += len(piece[2])
        if found and (piece is None or size >= CHUNK):
            which, first, last, anchor, code = runs_by_piece(found, np.frombuffer(b"".join(x[2] for x in found), np.uint8), crowds, tasks)
            text, at = np.array([x[:2] for x in found]).T
            move = (at - np.cumsum([0, *(len(x[2]) for x in found[:-1])]))[which]
            out.append((text[which], first + move, last + move, anchor, code))
            found, size = [], 0
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64),) * 5


def store_texts(docs: DataFrame, folder: str) -> None:
    """Write (doc_id, text) to files of compressed blocks in ``folder``, and an index of the blocks."""

    def write(batches):
        store, base = open_store(f"{folder}/texts")
        store.create_dir(base, recursive=True)
        name, found, ids, texts, size, offset = uuid.uuid4().hex, [], [], [], 0, 0
        with store.open_output_stream(f"{base}/{name}") as out:
            for row in chain(rows(batches, "doc_id", "text"), [None]):
                if row:
                    ids.append(row[0])
                    texts.append((row[1] or "").encode())
                    size += len(texts[-1]) + 16
                if ids and (row is None or size >= BLOCK):
                    data = zstandard.ZstdCompressor().compress(b"".join([np.array([len(ids), *ids, *map(len, texts)], "<i8").tobytes(), *texts]))
                    out.write(data)
                    found.append((uuid.uuid4().int >> 65, name, offset, len(data), size))
                    ids, texts, size, offset = [], [], 0, offset + len(data)
        if found:
            yield batch(found, INDEX)

    docs.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def batch(found: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows or, from a tuple of arrays, columns as an Arrow batch of the Spark ``schema``."""
    names, kinds = zip(*(x.split() for x in schema.split(", ")))
    columns = found if isinstance(found, tuple) else zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[k]) for c, k in zip(columns, kinds)], names)


def over_texts(index: DataFrame, folder: str, compute, schema: str, *more: str) -> DataFrame:
    """The batches that ``compute`` makes of each block: its number, document ids, texts and columns ``more``."""

    def run(batches):
        store, base = open_store(f"{folder}/texts")
        for block, file, offset, length, *values in rows(batches, "block", "file", "offset", "length", *more):
            with store.open_input_file(f"{base}/{file}") as f:
                f.seek(offset)
                data = zstandard.ZstdDecompressor().decompress(f.read(length))
            n = int.from_bytes(data[:8], "little")
            head = np.frombuffer(data, "<i8", 2 * n + 1)
            ends = (16 * n + 8 + np.cumsum(head[n + 1 :])).tolist()
            yield from compute(block, head[1 : n + 1], [data[a:b] for a, b in zip([16 * n + 8, *ends], ends)], *values)

    return index.select("block", "file", "offset", "length", *more).repartition(spread(index.sparkSession, folder)).mapInArrow(run, schema)


def spread(spark: SparkSession, folder: str) -> int:
    """Tasks for work on all blocks: a few for each core, and at most 16 blocks in one."""
    blocks = spark.read.parquet(f"{folder}/index").count()
    return max(1, min(blocks, max(3 * spark.sparkContext.defaultParallelism, blocks // 16)))


def dealt(task: np.ndarray, tasks: int, block: int, *columns: np.ndarray):
    """Columns cut up by task, as rows (task, block, bytes of each column)."""
    order = np.argsort(task, kind="stable")
    cuts = np.searchsorted(task[order], np.arange(tasks + 1))
    return [(t, block, *(c[part].tobytes() for c in columns)) for t in range(tasks) if len(part := order[cuts[t] : cuts[t + 1]])]


def gathered(batches, *kinds: str) -> tuple[list[int], np.ndarray, list[np.ndarray]]:
    """What ``dealt`` sent to one partition: block of each row, row and task of each entry, and the columns."""
    blocks, columns = [], [[] for _ in range(len(kinds) + 2)]
    for task, block, *packed in rows(batches, "task", "block", *(f"c{i}" for i in range(len(kinds)))):
        values = [np.frombuffer(c, k) for c, k in zip(packed, kinds)]
        for column, c in zip(columns, (np.full(len(values[0]), len(blocks)), np.full(len(values[0]), task), *values)):
            column.append(c)
        blocks.append(block)
    return blocks, [np.concatenate(c) for c in columns] if blocks else None


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before, the first included."""
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], 0)])) if len(columns[0]) else np.zeros(0, np.int64)


def by_owner(owner: np.ndarray, wanted: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each owner of ``wanted`` entries, and where they are."""
    found = np.flatnonzero(wanted)
    found = found[np.argsort(owner[found], kind="stable")]
    return [(int(owner[part[0]]), part) for part in np.split(found, changes(owner[found])[1:]) if len(part)]


def shared_anchors(index: DataFrame, folder: str, tasks: int) -> DataFrame:
    """(block, anchors): per block, the low 32 bits of anchors that other blocks have too."""

    def collect(block, ids, texts):
        anchor = np.unique(runs_of(texts)[3])
        if len(anchor):
            yield batch(dealt((anchor >> 8) % tasks, tasks, block, anchor.astype("<u4")), "task int, block long, c0 binary")

    def match(batches):
        blocks, found = gathered(batches, "<u4")
        if blocks:
            owner, task, low = found
            key = task << 32 | low
            order = np.argsort(key, kind="stable")
            same = key[order][1:] == key[order][:-1]
            common = np.sort(order[np.concatenate([same, [False]]) | np.concatenate([[False], same])])
            cuts = [*changes(owner[common]).tolist(), len(common)]
            if len(common):
                yield batch([(blocks[owner[common[a]]], low[common[a:b]].tobytes()) for a, b in zip(cuts, cuts[1:])], "block long, anchors binary")

    sent = over_texts(index, folder, collect, "task int, block long, c0 binary").repartition(tasks, "task")
    return sent.mapInArrow(match, "block long, anchors binary").groupBy("block").agg(F.collect_list("anchors").alias("anchors"))


def compared_segments(index: DataFrame, folder: str, tasks: int) -> DataFrame:
    """What hashes tell of segments whose anchor several documents have, as ``COMPARED``.

    Where all segments of an anchor are copies, rows hold per block their hashes and the smallest
    document (``codes``, ``leasts``). Where over ``CROWD`` differ, rows hold per block the anchors as
    ``met`` tells them apart (``crowds``) and, for each distinct segment, its place and the block's smallest and
    largest document with it (``places``). Otherwise there is a row for each block and distinct segment
    with its smallest and largest document; one block is to ``send`` it. A place is 128 times the
    offset in the block's texts, plus the length.
    """
    crowd = CROWD
    sent = "task int, block long, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary"

    def collect(block, ids, texts, anchors):
        text, start, last, anchor, code = runs_of(texts)
        order = np.lexsort((code, anchor))
        place = (np.cumsum([0, *map(len, texts)])[text] + start) << 7 | last - start + LENGTH
        anchor, code, doc, place = anchor[order], code[order], ids[text[order]], place[order]
        if not len(anchor):
            return
        group = changes(anchor)
        several = np.repeat(np.minimum.reduceat(doc, group) < np.maximum.reduceat(doc, group), np.diff(np.append(group, len(anchor))))
        first = changes(anchor, code)
        least, most = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
        good = several[first] | np.isin(anchor[first] & 0xFFFFFFFF, np.frombuffer(b"".join(anchors or ()), "<u4"))
        anchor, code = anchor[first][good], code[first][good]
        if len(anchor):
            yield batch(dealt((anchor >> 8) % tasks, tasks, block, anchor.astype("<u4"), code, least[good], most[good], place[first][good]), sent)

    def match(batches):
        blocks, found = gathered(batches, "<u4", *["<i8"] * 4)
        if not blocks:
            return
        owner, task, low, code, least, most, place = found
        key = task << 32 | low
        order = np.lexsort((code, key))
        owner, key, code, least, most, place = (c[order] for c in (owner, key, code, least, most, place))
        group, first = changes(key), changes(key, code)
        size = np.diff(np.append(first, len(key)))
        lowest, highest = np.repeat(np.minimum.reduceat(least, first), size), np.repeat(np.maximum.reduceat(most, first), size)
        segments = np.repeat(np.diff(np.append(np.searchsorted(first, group), len(first))), np.diff(np.append(group, len(key))))
        differ = (segments > 1) & (segments <= crowd)
        copies = [(blocks[i], code[part].tobytes(), lowest[part].tobytes(), *[None] * 8) for i, part in by_owner(owner, (segments == 1) & (most > lowest))]
        crowds = [(blocks[i], None, None, np.unique(key[part]).tobytes(), np.array([place[part], least[part], most[part]]).tobytes(), *[None] * 6) for i, part in by_owner(owner, segments > crowd)]
        if copies or crowds:
            yield batch(copies + crowds, COMPARED)
        sends = np.zeros(len(key), bool)
        sends[first] = True
        for at in range(0, int(differ.sum()), 100_000):
            part = np.flatnonzero(differ)[at : at + 100_000]
            none = [None] * len(part)
            yield batch((np.array(blocks)[owner[part]], none, none, none, none, key[part], code[part], lowest[part], highest[part], place[part], sends[part]), COMPARED)

    with_anchors = index.join(shared_anchors(index, folder, tasks).hint("merge"), "block", "left")
    return over_texts(with_anchors, folder, collect, sent, "anchors").repartition(tasks, "task").mapInArrow(match, COMPARED)


def sorted_strings(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Segment and start of every suffix of at least ``LENGTH`` bytes, in the suffixes' order.

    Column-wise construction: row r of the transform holds the symbol before the r-th suffix. The
    symbol before a segment's newest suffix starts its next one, whose rank is the number of
    smaller symbols in the transform plus that of equal ones above. Zero ends a segment.
    """
    n, lengths = len(segments), np.array(list(map(len, segments)))
    data = np.frombuffer(b"".join(segments), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    ends = np.cumsum(lengths, dtype=np.int32)
    suffix, transform, newest, live = ends, data[ends - 1], np.arange(n), np.arange(n)
    for column in range(1, int(lengths.max()) + 1):
        live_now = lengths[live] >= column
        live, newest = live[live_now], newest[live_now]
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(transform), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        # Finished segments' zeros sort first and have no successor; the n empty suffixes stand there instead.
        place = rank[newest] - np.count_nonzero(transform == 0) + n
        by_place = np.argsort(place)
        live, newest = live[by_place], place[by_place]
        begin = ends[live] - column
        before = np.where(lengths[live] > column, data[begin - 1], 0)
        old = np.ones(len(transform) + len(live), bool)
        old[newest] = False
        merged = np.empty(len(old), np.uint8), np.empty(len(old), np.int32)
        for column_now, values, added in zip(merged, (transform, suffix), (before, begin)):
            column_now[old], column_now[newest] = values, added
        transform, suffix = merged
    suffix = suffix[n:]  # without the empty ones
    owner = np.searchsorted(ends, suffix, "right")
    long = ends[owner] - suffix >= LENGTH
    owner, suffix = owner[long], suffix[long]
    return owner, suffix - (ends - lengths)[owner]


def earliest(segments: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each string start of each distinct segment, the smallest document that has the string."""
    owner, start = sorted_strings(segments)
    text = np.frombuffer(b"".join(segments), np.uint8)
    begins = np.cumsum([0, *map(len, segments[:-1])])
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[begins[owner] + start]
    first = np.flatnonzero(np.concatenate([[True], (strings[1:] != strings[:-1]).any(1)]))
    least = np.repeat(np.minimum.reduceat(docs[owner], first), np.diff(np.append(first, len(owner))))
    by_start = np.lexsort((start, owner))
    return np.split(least[by_start], np.cumsum([len(x) - LENGTH + 1 for x in segments])[:-1])


def sent_segments(sends: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Fetch the segments that rows of ``COMPARED`` stand for, with their smallest and largest document."""
    sent = "anchor long, code long, smallest long, largest long, segment binary"

    def collect(block, ids, texts, wanted):
        whole = b"".join(texts)
        for a in range(0, len(wanted), 20_000):
            part = [(*x.values(), x["place"] >> 7) for x in wanted[a : a + 20_000]]
            yield batch([(anchor, code, least, most, whole[at : at + (place & 127)]) for anchor, code, least, most, place, at in part], sent)

    wanted = sends.groupBy("block").agg(F.collect_list(F.struct("anchor", "code", "least", "most", "place")).alias("wanted"))
    return over_texts(index.join(wanted.hint("merge"), "block"), folder, collect, sent, "wanted")


def crowded_strings(compared: DataFrame, index: DataFrame, folder: str, tasks: int) -> DataFrame:
    """(block, codes, leasts): strings of crowded anchors that a smaller document has, and the smallest one."""
    sent, found = "task int, block long, c0 binary, c1 binary, c2 binary", "block long, codes binary, leasts binary"

    def collect(block, ids, texts, places):
        whole = b"".join(texts)
        place, least, most = np.concatenate([np.frombuffer(x, "<i8").reshape(3, -1) for x in places], 1)
        for a in range(0, len(place), 20_000):
            at, size = place[a : a + 20_000] >> 7, place[a : a + 20_000] & 127
            begin = np.cumsum(size) - size
            start, run = each_start(begin, begin + size - LENGTH)
            code = codes_of(sixteens(np.frombuffer(b"".join(whole[i : i + n] for i, n in zip(at.tolist(), size.tolist())), np.uint8)), start, start)
            order = np.argsort(code, kind="stable")
            first, run = changes(code[order]), run[order] + a
            code = code[order][first]
            yield batch(dealt(code % tasks, tasks, block, code, np.minimum.reduceat(least[run], first), np.maximum.reduceat(most[run], first)), sent)

    def match(batches):
        blocks, strings = gathered(batches, *["<i8"] * 3)
        if blocks:
            owner, _, code, least, most = strings
            order = np.argsort(code, kind="stable")
            owner, code, least, most = (c[order] for c in (owner, code, least, most))
            first = changes(code)
            lowest = np.repeat(np.minimum.reduceat(least, first), np.diff(np.append(first, len(code))))
            held = [(blocks[i], code[part].tobytes(), lowest[part].tobytes()) for i, part in by_owner(owner, most > lowest)]
            if held:
                yield batch(held, found)

    crowds = compared.where("places is not null").groupBy("block").agg(F.collect_list("places").alias("places"))
    return over_texts(index.join(crowds.hint("merge"), "block"), folder, collect, sent, "places").repartition(tasks, "task").mapInArrow(match, found)


def earliest_holders(compared: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """(anchor, code, least, first, last): the smallest document with strings of a segment that differs from others.

    Starts whose strings no smaller document has than any holder's are left out.
    """
    found = "anchor long, code long, least long, first long, last long"

    def compare(batches):
        several, out = [], []
        for row in chain(rows(batches, "anchor", "code", "smallest", "largest", "segment"), [None]):
            if several and (row is None or len(several) >= COLLECTION and row[0] != several[-1][0]):
                for (anchor, code, _, largest, _), least in zip(several, earliest([x[4] for x in several], np.array([x[2] for x in several]))):
                    cuts = [0, *(np.flatnonzero(np.diff(least)) + 1).tolist(), len(least)]
                    out += [(anchor, code, int(least[a]), a, b - 1) for a, b in zip(cuts, cuts[1:]) if least[a] < largest]
                several = []
            if out and (row is None or len(out) >= 20_000):
                yield batch(out, found)
                out = []
            if row:
                several.append(row)

    alone = sent_segments(compared.where("send"), index, folder)
    return alone.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, found)


def remove_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """What is left of each of ``docs`` (doc_id, text) without strings that start in a smaller doc_id.

    Strings are ``LENGTH`` bytes of UTF-8, never span documents and are judged on the input. A null
    text is empty; a null doc_id counts as larger than all others. Rows that share a doc_id don't
    affect each other. Returns doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``.
    """
    spark = docs.sparkSession
    store_texts(docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "text"), folder)
    index = spark.read.parquet(f"{folder}/index")
    tasks = (index.agg(F.sum("size")).first()[0] or 0) // (TASK_ANCHORS * 15) + 1
    compared_segments(index, folder, tasks).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    earliest_holders(compared, index, folder).write.parquet(f"{folder}/holders")
    holders = spark.read.parquet(f"{folder}/holders").withColumnRenamed("least", "holder")
    crowds = compared.where("crowds is not null").groupBy("block").agg(F.collect_list("crowds").alias("crowds"))
    copies = compared.where("codes is not null").select("block", "codes", "leasts").unionByName(crowded_strings(compared, index, folder, tasks)).groupBy("block").agg(F.collect_list(F.struct("codes", "leasts")).alias("copies"))
    parts = compared.where("code is not null").join(holders.hint("merge"), ["anchor", "code"]).where("holder < most")
    parts = parts.groupBy("block").agg(F.collect_list(F.struct("code", "holder", "first", "last")).alias("parts"))

    def cut(block, ids, texts, copies, parts, crowds):
        text, start, end, _, code = runs_of(texts, np.frombuffer(b"".join(crowds or ()), "<i8"), tasks)
        whole = [np.frombuffer(b"".join(x[c] for x in copies or ()), "<i8") for c in ("codes", "leasts")]
        some = np.array([tuple(x.values()) for x in parts or ()], np.int64).reshape(-1, 4).T
        known, least, first, last = (np.concatenate(x) for x in zip((*whole, np.zeros_like(whole[0]), np.full_like(whole[0], -1)), some))
        order = np.argsort(known)
        low, high = (np.searchsorted(known[order], code, side) for side in ("left", "right"))
        run = np.repeat(np.arange(len(code)), high - low)
        match = order[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - high, high - low)] if len(run) else run
        good = least[match] < ids[text[run]] if len(run) else run.astype(bool)
        run, match = run[good], match[good]
        begins = start[run] + first[match]
        ends = np.where(last[match] < 0, end[run], start[run] + last[match]) + LENGTH
        by_place = np.lexsort((begins, text[run]))
        cuts = np.searchsorted(text[run][by_place], np.arange(len(ids) + 1))
        begins, ends, out = begins[by_place].tolist(), ends[by_place].tolist(), []
        for i, (doc_id, data) in enumerate(zip(ids.tolist(), texts)):
            kept, at, n = [], 0, 0
            for a, b in zip(begins[cuts[i] : cuts[i + 1]], ends[cuts[i] : cuts[i + 1]]):
                if a > at or not n:
                    kept.append(data[at:a])
                    n += 1
                at = max(at, b)
            kept = b"".join([*kept, data[at:]])
            out.append((doc_id if doc_id < LAST else None, len(data), len(data) - len(kept), n, kept))
        yield batch(out, LEFT)

    for known in (copies, parts, crowds):
        index = index.join(known.hint("merge"), "block", "left")
    return over_texts(index, folder, cut, LEFT, "copies", "parts", "crowds")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left, with a digest of it."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"), work_dir(spark, "repeats"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
