"""Pack documents into fixed windows of tokens with little padding.

Documents longer than a window are first cut into full windows. What is left is packed by
best-fit decreasing: pieces go, longest first, into the open window with the least room that
still takes them. A segment tree over the remaining room finds that window.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidelake.llm.token_files import packed_kind
from tidelake.llm.tokens import rows, shared_encoder, tokenizer_path
from tidelake.session import read_table, work_dir

WINDOW = 4096
GROUP_PIECES = 200_000
#: Bytes of ids that a task gathers before it passes them on.
BATCH_BYTES = 4_000_000
PIECE = "piece long, doc_id long, start long, length long, doc_tokens long, tie long, ids binary"
PLACE = "piece long, sequence_id long, offset long"
DIGESTS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows by the room they have left, with a segment tree over the amounts of room."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        node = self._leaves + room
        while node and not self._any[node]:
            self._any[node] = 1
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``length``; its number and room."""
        node = self._leaves + length
        while not self._any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._any[2 * node])
        room = node - self._leaves
        window = self._windows[room].pop()
        if not self._windows[room]:
            self._any[node] = 0
            while node > 1 and not self._any[node ^ 1]:
                node //= 2
                self._any[node] = 0
        return window, room


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The window and the offset of each piece; ``lengths`` must fall and be at most ``size``."""
    open_windows, windows, offsets, used = OpenWindows(size), [], [], 0
    for length in lengths:
        found = open_windows.take(length)
        if found is None:
            found, used = (used, size), used + 1
        window, room = found
        windows.append(window)
        offsets.append(size - room)
        if room > length:
            open_windows.put(window, room - length)
    return windows, offsets


def document_pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Each document's full windows and the piece that is left, with their ids and a number of their own.

    ``tie`` orders pieces that share doc_id, start and length, whatever task cut them.
    """
    tokenizer = tokenizer_path(tokenizer)

    def cut(batches):
        encoder, found, waiting, number = shared_encoder(tokenizer), [], 0, TaskContext.get().partitionId() << 40
        kind = packed_kind(encoder.vocabulary)
        for doc_id, text in rows(batches, "doc_id", "text"):
            ids = encoder.encode(text).astype(kind)
            for start in range(0, len(ids), window):
                piece = ids[start : start + window].tobytes()
                found.append((number, doc_id, start, min(window, len(ids) - start), len(ids), zlib.crc32(piece), piece))
                number, waiting = number + 1, waiting + len(piece)
                if len(found) >= 10_000 or waiting >= BATCH_BYTES:
                    yield _batch(found, PIECE)
                    found, waiting = [], 0
        if found:
            yield _batch(found, PIECE)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def place_pieces(pieces: DataFrame, groups: int, window: int = WINDOW) -> DataFrame:
    """``sequence_id`` and ``offset`` of each piece, packing each of ``groups`` groups by itself."""

    def pack(batches):
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("tie", "ascending")])
            windows, offsets = best_fit(table["length"].to_pylist(), window)
            first = TaskContext.get().partitionId() << 32
            placed = [table["piece"], pa.array(np.array(windows, np.int64) + first), pa.array(offsets, pa.int64())]
            yield from pa.table(placed, ["piece", "sequence_id", "offset"]).to_batches()

    known = pieces.select("piece", "doc_id", "start", "length", "tie")
    return known.repartition(groups, "piece").mapInArrow(pack, PLACE)


def pack_documents(docs: DataFrame, folder: str, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack whole ``docs`` (doc_id, text; other columns are left) into windows of ``window`` tokens.

    A row is a piece: its ``ids`` stand in window ``sequence_id`` from ``offset`` on, and in its
    document from ``start`` on. They are little-endian integers, of 16 bits if the vocabulary
    fits them and else of 32 (``token_files.packed_kind``).

    A document is its ids and the end id; a null text counts as empty and is one end id. Every
    id lies in one piece. Rows that share a doc_id are documents of their own. Pieces are kept
    in ``folder``; groups of about ``GROUP_PIECES`` are packed side by side, so padding at the
    end of a group is all that splitting costs. An empty table gives no rows.
    """
    document_pieces(docs, tokenizer, window).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    placed = place_pieces(pieces, max(1, math.ceil(pieces.count() / GROUP_PIECES)), window)
    # Places are small beside ids, so they are hashed and the ids needn't be sorted.
    return pieces.join(placed.hint("shuffle_hash"), "piece").select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def with_digests(packed: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids (little-endian, 32 bits) in place of the ids."""
    kind = packed_kind(shared_encoder(tokenizer_path(tokenizer)).vocabulary)

    def digest(batches):
        for batch in batches:
            crc = [zlib.crc32(np.frombuffer(x, kind).astype("<u4")) for (x,) in rows([batch], "ids")]
            columns = {**{c: batch.column(c) for c in batch.schema.names}, "ids_crc32": pa.array(crc, pa.int64())}
            names = [x.split()[0] for x in DIGESTS.split(", ")]
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    return packed.mapInArrow(digest, DIGESTS)


def _batch(found: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(x.split() for x in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == "binary" else pa.int64()) for c, k in zip(zip(*found), kinds)], list(names))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in windows of 4,096 tokens, with a digest of each piece's ids."""
    return with_digests(pack_documents(read_table(spark, tables_dir, "documents"), work_dir(spark, "pieces")))
