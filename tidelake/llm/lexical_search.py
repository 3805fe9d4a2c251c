"""Find the documents that match queries best, without scoring every document.

Documents are indexed a shard at a time. For each term a shard has an impact list: its documents
in descending order of what the term adds to their score. The Best Position Algorithm reads the
lists of a query's terms from the top and looks each new document up in all of them at once. It
remembers every position seen that way, and a list's best position is the last one before the
first gap. No unseen document scores more than the sum of what stands at the best positions, so
reading ends once that is below the lowest score that still ranks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.llm.decontamination import split_words
from tidelake.session import read_table, work_dir

#: Query text that is searched for in one pass over the documents. More queries take more passes.
BLOCK_BYTES = 32_000_000
#: Postings, one for each document and term of it, that a shard holds before it is searched.
SHARD_POSTINGS = 1_000_000
#: Positions that are first read from each list; each further read takes twice as many.
FIRST_READ = 16
INDEXED = "doc_id long, n long, terms array<int>, counts array<int>"


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and, for terms of ``vocabulary``, numbers and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches):
        number = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths, terms, counts, ends = [], [], [], [0]
                for text in part.column("text").to_pylist():
                    words = split_words(text)
                    held = [(number[w], c) for w, c in Counter(words).items() if w in number]
                    terms += [t for t, _ in held]
                    counts += [c for _, c in held]
                    lengths.append(len(words))
                    ends.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, INDEXED)


def term_weights(found: dict[int, int], n_docs: int, size: int) -> np.ndarray:
    """A term's weight by the number of documents that hold it: rare terms weigh more."""
    return np.array([np.floor(1000 * np.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1))) for t in range(size)], np.int64)


class Shard:
    """Documents with their terms' impacts, by document and as impact lists by term.

    ``docs`` numbers the document of each posting and ascends; all arrays are 64-bit integers.
    """

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.terms, self.impacts = terms, impacts
        self.n_docs = int(docs[-1]) + 1
        self.doc_start = np.searchsorted(docs, np.arange(self.n_docs + 1))
        order = np.lexsort((-impacts, terms))
        self.list_start = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.list_docs, self.list_impacts = docs[order], impacts[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def direct(self, docs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look ``docs`` up in the lists of ``wanted`` terms: their scores, and the places seen."""
        starts, sizes = self.doc_start[docs], self.doc_start[docs + 1] - self.doc_start[docs]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        own = wanted[self.terms[at]]
        return np.add.reduceat(np.where(own, self.impacts[at], 0), first), self.place[at[own]]

    def best(self, query: np.ndarray, n_terms: int, top: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, unsorted: the ``top`` best, all that tie with the last, none below ``floor`` or 1."""
        wanted = np.zeros(n_terms, bool)
        wanted[query] = True
        starts, ends = (self.list_start[query + i] for i in (0, 1))
        starts, ends = starts[ends > starts], ends[ends > starts]
        positions, known = starts.copy(), np.zeros(self.n_docs, bool)
        seen = np.zeros(len(self.place) + 1, bool)
        docs, scores, depth, step, least = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_READ, max(floor, 1)
        while (positions < ends).any():
            read = [self.list_docs[s + depth : min(s + depth + step, e)] for s, e in zip(starts, ends)]
            new = np.unique(np.concatenate(read))
            new = new[~known[new]]
            depth, step = depth + step, step * 2
            if len(new):
                known[new] = True
                found, places = self.direct(new, wanted)
                seen[places] = True
                docs, scores = np.append(docs, new[found >= least]), np.append(scores, found[found >= least])
                if len(docs) > top:
                    least = max(least, int(np.partition(scores, -top)[-top]))
                    docs, scores = docs[scores >= least], scores[scores >= least]
            for i, (at, end) in enumerate(zip(positions, ends)):
                gap = int(np.argmin(seen[at:end])) if at < end else 0
                positions[i] = end if at < end and seen[at + gap] else at + gap
            if (len(docs) >= top or floor) and self.list_impacts[positions[positions < ends] - 1].sum() < least:
                break
        return docs, scores


def shards(batches: Iterable[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int):
    """(document ids, shard) of a stream of indexed documents, ``SHARD_POSTINGS`` or a little more at a time."""
    held, size = [], 0

    def build():
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        sizes = table.column("terms").combine_chunks().value_lengths().to_numpy()
        m = 10 + 90 * table.column("n").to_numpy() * n_docs // n_terms
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(m, sizes)))
        return table.column("doc_id").to_pylist(), Shard(np.repeat(np.arange(len(sizes)), sizes), terms, impacts, len(weights))

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            size += len(held[-1].column("terms").flatten())
            if size >= SHARD_POSTINGS:
                yield build()
                held, size = [], 0
    if held:
        yield build()


def search_indexed(indexed: DataFrame, queries: list[tuple[int | None, list[int]]], n_terms: int, top: int) -> DataFrame:
    """Each task's best documents (item_id, doc_id, score) for queries of term numbers."""
    spark = indexed.sparkSession
    n_docs, total = indexed.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    found = dict(indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    shared = spark.sparkContext.broadcast((term_weights(found, n_docs, n_terms), [(i, np.array(q, np.int64)) for i, q in queries]))

    def search(batches):
        weights, asked = shared.value
        best = defaultdict(list)
        for ids, shard in shards(batches, weights, n_docs, total):
            for number, (_, query) in enumerate(asked):
                held = best[number]
                docs, scores = shard.best(query, len(weights), top, held[-1][1] if len(held) == top else 0)
                ranked = held + [(ids[d], s) for d, s in zip(docs.tolist(), scores.tolist())]
                best[number] = sorted(ranked, key=lambda x: (-x[1], x[0] is None, x[0] or 0))[:top]
        for number, held in best.items():
            if held:
                columns = [asked[number][0]] * len(held), *zip(*held)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return indexed.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z
    in lower case; each counts once in a query. A document without any query term is not ranked.
    Equal scores rank by doc_id, null last. Null texts have no terms, rows that share a doc_id are
    documents of their own, and queries that share an item_id, null too, are one. Queries are
    taken in blocks of ``BLOCK_BYTES``, with one index each in ``folder``.
    """
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        asked = defaultdict(set)
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").collect():
            asked[item_id].update(split_words(text))
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*asked.values())))}
        index_terms(docs, vocabulary).write.parquet(f"{folder}/{block}")
        indexed = spark.read.parquet(f"{folder}/{block}")
        found.append(search_indexed(indexed, [(i, sorted(vocabulary[w] for w in q)) for i, q in asked.items()], len(vocabulary), top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return search(docs, benchmark, work_dir(spark, "search"))
