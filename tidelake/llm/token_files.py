"""Token files: whole corpora as entropy-coded blocks that decode in parallel.

One frequency table, counted over all documents, serves every block. A block holds whole
documents and is coded by a range asymmetric numeral system with interleaved lanes: token
``i`` belongs to lane ``i % lanes``, and all lanes share one stream of 32-bit words. Every
``CHECKPOINT`` steps a block keeps its lanes' states and the place in the stream, so a reader
may begin there. Blocks end with a CRC-32 and name the table they need by its own.

A folder of token files has ``encoded`` (the plain ids from which the rest is made), ``table`` (the quantised frequencies), ``data-*`` (blocks, one
file per task, documents in ascending id order) and ``index`` (a Parquet table with one row
per block). Files get a name of their own for each attempt and only the index names them, so
a task that runs twice leaves the result right.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.functions.storage import open_store
from tidelake.llm.texts import with_text_column
from tidelake.llm.tokens import rows, shared_encoder, tokenizer_path
from tidelake.session import read_table, work_dir

SCALE = 20
LANES = 1024
CHECKPOINT = 128
BLOCK_TOKENS = 1 << 18
LOW = np.uint64(1 << 31)
HEADER = struct.Struct("<4s6I")
INDEX = "file string, part int, start long, offset long, length long, n_docs long, n_tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def quantise(counts: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Frequencies that add up to ``2**scale``, at least 1 for each token that occurs."""
    seen = counts > 0
    if not seen.any():
        return np.zeros(len(counts), "<u4")
    spare = (1 << scale) - int(seen.sum())
    if spare < 0:
        raise ValueError(f"{seen.sum()} tokens don't fit a table of {scale} bits")
    share = np.floor(counts / counts.sum() * spare).astype(np.int64) + seen
    share[np.argmax(share)] += (1 << scale) - share.sum()
    return share.astype("<u4")


class BlockCoder:
    """Encode and decode blocks of documents with one frequency table."""

    def __init__(self, table: np.ndarray, scale: int = SCALE):
        self.scale, self.crc = np.uint64(scale), zlib.crc32(table.tobytes())
        self.freq = table.astype(np.uint64)
        self.first = np.cumsum(self.freq) - self.freq
        self.symbol = np.repeat(np.arange(len(table), dtype="<u4"), table)

    def encode(self, ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
        lanes = min(LANES, len(ids))
        steps = -(-len(ids) // lanes)
        state, words, marks = np.full(lanes, LOW), [], []
        shift = np.uint64(31 + 32) - self.scale
        for step in reversed(range(steps)):
            token = ids[step * lanes : (step + 1) * lanes]
            x, freq = state[: len(token)], self.freq[token]
            full = x >> shift >= freq
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> np.uint64(32), x)
            quotient = x // freq
            state[: len(token)] = (quotient << self.scale) + (x - quotient * freq) + self.first[token]
            if step % CHECKPOINT == 0:
                marks.append((step, state.copy()))
        words.reverse()
        before = np.cumsum([0, *map(len, words)])
        body = b"".join([
            HEADER.pack(b"RANS", self.crc, len(ids), lanes, len(marks), len(doc_ids), int(before[-1])),
            np.array([x is None for x in doc_ids], "u1").tobytes(),
            np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
            np.array(lengths, "<u4").tobytes(),
            np.array([before[step] for step, _ in reversed(marks)], "<u4").tobytes(),
            *(x.tobytes() for _, x in reversed(marks)),
            *(x.tobytes() for x in words),
        ])
        return body + struct.pack("<I", zlib.crc32(body))

    def decode(self, block: bytes, first_checkpoint: int = 0) -> tuple[np.ndarray, list, np.ndarray]:
        """The ids from a checkpoint on, and the ids and lengths of the block's documents."""
        magic, crc, n, lanes, marks, docs, n_words = HEADER.unpack_from(block)
        if magic != b"RANS" or struct.unpack("<I", block[-4:])[0] != zlib.crc32(block[:-4]):
            raise ValueError("damaged block of token ids")
        if crc != self.crc:
            raise ValueError("the block was written with another frequency table")
        at = HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(block, kind, count, at)
            at += found.nbytes
            return found

        null, doc_ids, lengths = take("u1", docs), take("<i8", docs), take("<u4", docs)
        places, states = take("<u4", marks), take("<u8", marks * lanes).reshape(marks, lanes)
        words = take("<u4", n_words)
        out, _ = self._tokens(states[first_checkpoint], words[int(places[first_checkpoint]) :], n - first_checkpoint * CHECKPOINT * lanes)
        return out, [None if z else int(x) for z, x in zip(null, doc_ids)], lengths

    def _tokens(self, state: np.ndarray, words: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The next ``count`` tokens from the lanes' states on, and the states after them."""
        state, place, lanes = state.astype(np.uint64), 0, len(state)
        out, mask = np.empty(count, "<u4"), np.uint64((1 << int(self.scale)) - 1)
        for start in range(0, count, lanes):
            x = state[: min(lanes, count - start)]
            slot = x & mask
            token = self.symbol[slot]
            out[start : start + len(x)] = token
            x = self.freq[token] * (x >> self.scale) + slot - self.first[token]
            low = np.flatnonzero(x < LOW)
            if place + len(low) > len(words):
                raise ValueError("damaged block of token ids")
            x[low] = x[low] << np.uint64(32) | words[place : place + len(low)]
            place += len(low)
            state[: len(x)] = x
        return out, state

    def decode_stretch(self, read: Callable[[int, int], bytes], length: int, number: int) -> np.ndarray:
        """The ids between a block's checkpoint ``number`` and the next, or its end.

        ``read`` gives bytes of the block, which is ``length`` long, from an offset on; only the
        stretch's own are read. Its lanes must end in the states of the next checkpoint, or at the
        end in those that encoding began with, so damage doesn't stay hidden.
        """
        magic, crc, n, lanes, marks, docs, n_words = HEADER.unpack(read(0, HEADER.size))
        if magic != b"RANS" or crc != self.crc:
            raise ValueError("not a block of this frequency table")
        places_at = HEADER.size + 13 * docs
        states_at, last = places_at + 4 * marks, number + 1 == marks
        places = np.frombuffer(read(places_at + 4 * number, 4 if last else 8), "<u4").tolist()
        states = np.frombuffer(read(states_at + 8 * lanes * number, 8 * lanes * (1 if last else 2)), "<u8").reshape(-1, lanes)
        begin, end = places[0], n_words if last else places[1]
        words = np.frombuffer(read(length - 4 - 4 * (n_words - begin), 4 * (end - begin)), "<u4")
        done = number * CHECKPOINT * lanes
        ids, after = self._tokens(states[0], words, min(n - done, CHECKPOINT * lanes))
        if (after != (LOW if last else states[1])).any():
            raise ValueError("damaged block of token ids")
        return ids


def packed_kind(vocabulary: int) -> str:
    """The narrowest integers that hold every id, for the plain ids of ``encoded``."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def token_counts(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each token occurs in all documents; what reaches the driver is the vocabulary's size."""

    kind = packed_kind(vocabulary)

    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        waiting = []
        for (ids,) in rows(batches, "ids"):
            waiting.append(ids)
            if len(waiting) == 256:
                total += np.bincount(np.frombuffer(b"".join(waiting), kind), minlength=vocabulary)
                waiting = []
        total += np.bincount(np.frombuffer(b"".join(waiting), kind), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for token, n in encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text; other columns are left) to token files.

    Documents follow each other in ascending doc_id, null first; rows that share an id follow
    in the order of their texts' hashes. A null text counts as empty and gives the end id.
    An empty table gives an empty index.
    """
    tokenizer, spark = tokenizer_path(tokenizer), docs.sparkSession
    vocabulary = shared_encoder(tokenizer).vocabulary
    kind = packed_kind(vocabulary)
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    with_text_column(hashed, ["doc_id", "hash"], "ids", "binary", lambda: lambda texts: [shared_encoder(tokenizer).encode(x).astype(kind).tobytes() for x in texts]).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    table = quantise(token_counts(encoded, vocabulary))
    shared = spark.sparkContext.broadcast(table)

    def write(batches):
        coder = BlockCoder(shared.value)
        store, base = open_store(folder)
        part = TaskContext.get().partitionId()
        name = f"data-{part:05d}-{uuid.uuid4().hex}"
        found, ids, doc_ids, start, offset, waiting = [], [], [], 0, 0, 0
        with store.open_output_stream(f"{base}/{name}") as out:
            for doc_id, packed in chain(rows(batches, "doc_id", "ids"), [(None, None)]):
                if packed is not None:
                    ids.append(np.frombuffer(packed, kind))
                    doc_ids.append(doc_id)
                    waiting += len(ids[-1])
                if ids and (waiting >= BLOCK_TOKENS or packed is None):
                    block = coder.encode(np.concatenate(ids), doc_ids, list(map(len, ids)))
                    out.write(block)
                    found.append((name, part, start, offset, len(block), len(ids), waiting))
                    start, offset = start + waiting, offset + len(block)
                    ids, doc_ids, waiting = [], [], 0
        if found:
            kinds = [pa.string(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [x.split()[0] for x in INDEX.split(", ")])

    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/table") as out:
        out.write(table.tobytes())
    ordered = encoded.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
    ordered.select("doc_id", "ids").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def stored_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Where each block lies, its number of ids, and as ``start`` the number of ids in all blocks before it."""
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").select("file", "offset", "length", "n_tokens", (F.col("start") + F.col("before")).alias("start"))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All ids in stretches: ``start``, the number of ids before a stretch, and its ``ids`` (little-endian, 32 bits).

    A stretch goes from one checkpoint to the next, so that the ids of one very long document are
    read by many tasks.
    """
    stretch = CHECKPOINT * LANES
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n_tokens") / stretch) - 1)).alias("number")
    stretches = stored_blocks(spark, folder).select("file", "offset", "length", "start", number)

    def read(batches):
        store, base = open_store(folder)
        with store.open_input_file(f"{base}/table") as f:
            coder = BlockCoder(np.frombuffer(f.read(), "<u4"))
        for file, offset, length, start, number in rows(batches, "file", "offset", "length", "start", "number"):
            with store.open_input_file(f"{base}/{file}") as f:
                ids = coder.decode_stretch(lambda at, size: f.read_at(size, offset + at), length, number)
            yield pa.RecordBatch.from_arrays([pa.array([start + number * stretch]), pa.array([ids.tobytes()])], ["start", "ids"])

    return stretches.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "offset", "number").mapInArrow(read, "start long, ids binary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and the CRC-32 of its ids (little-endian, 32 bits).

    ``start`` counts the ids of all documents before it. Any number of tasks share the blocks.
    """
    blocks = stored_blocks(spark, folder)

    def read(batches):
        store, base = open_store(folder)
        coder = None
        for file, offset, length, start in rows(batches, "file", "offset", "length", "start"):
            if coder is None:
                with store.open_input_file(f"{base}/table") as f:
                    coder = BlockCoder(np.frombuffer(f.read(), "<u4"))
            with store.open_input_file(f"{base}/{file}") as f:
                f.seek(offset)
                ids, doc_ids, lengths = coder.decode(f.read(length))
            ends = np.cumsum(lengths.astype(np.int64))
            crc = [zlib.crc32(x) for x in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(crc, pa.int64())], [x.split()[0] for x in DOCUMENT.split(", ")])

    # By number: a block's row is short and its work is not, so the partitions mustn't be merged.
    return blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "offset").mapInArrow(read, DOCUMENT)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files in the shared folder and read them back."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder)
