"""Find benchmark passages in documents.

An item's windows are its runs of ten words; a shorter item is one window. A document that
holds a window holds the window's rarest word in particular, so that word alone is looked up
(the necessary prefix of an exact containment), at its known place in the item. A place too
near an end of the document or the item to leave room for a window is passed over, and what
remains is compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.texts import with_text_column
from tidelake.session import read_table, work_dir

WINDOW = 10
#: Benchmark text that one pass over the documents looks for. Larger benchmarks take more passes.
BLOCK_BYTES = 32_000_000
FOUND = "struct<n_words:long,hits:array<int>,items:array<string>>"
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def rarest_words(items: list[list[bytes]], seen: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """Where to look: word -> (item, place) of the rarest word of each window, the first of equals."""
    index: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for item, words in enumerate(items):
        size, known = min(WINDOW, len(words)), set()
        for start in range(len(words) - size + 1 if words else 0):
            window = tuple(words[start : start + size])
            if window in known:  # an item may repeat itself; one place finds all that is equal
                continue
            known.add(window)
            place = min(range(start, start + size), key=lambda i: (seen.get(words[i], 0), words[i], i))
            index[words[place]].add((item, place))
    return {word: sorted(places) for word, places in index.items()}


def find_items(words: list[bytes], items: list[list[bytes]], index: dict[bytes, list[tuple[int, int]]]) -> tuple[set[int], set[int]]:
    """The places of words inside occurring windows, and the items that these belong to."""
    hits: set[int] = set()
    found: set[int] = set()
    for at in [i for i, word in enumerate(words) if word in index]:
        for item, place in index[words[at]]:
            own = items[item]
            size = min(WINDOW, len(own))
            before, after = min(at, place, size - 1), min(len(words) - at, len(own) - place, size)
            if before + after < size:
                continue
            left = next((k for k in range(before) if words[at - k - 1] != own[place - k - 1]), before)
            if left + after < size:
                continue
            right = next((k for k in range(1, after) if words[at + k] != own[place + k]), after)
            if left + right >= size:
                hits.update(range(at - left, at + right))
                found.add(item)
    return hits, found


def count_words(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of ``wanted`` occurs in all documents; what is gathered is at most its size."""

    def prepare():
        def count(texts):
            total = Counter(w for x in texts for w in split_words(x) if w in wanted)
            return [list(total.items()), *[[] for _ in texts[1:]]]

        return count

    counts = with_text_column(docs, [], "n", "array<struct<word:binary,n:long>>", prepare)
    return {bytes(w): n for w, n in counts.select(F.explode("n").alias("n")).groupBy("n.word").agg(F.sum("n.n")).collect()}


def mark_contamination(docs: DataFrame, benchmark: DataFrame, folder: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``found``: n_words, places of hit words, items as strings.

    ``benchmark`` (item_id, text) is searched for in blocks of bounded size, one pass over the
    documents each; between passes ``folder`` takes the result so far. Null texts have no words,
    a null item_id is the empty string, and items that share an id count once.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = benchmark.where(part == block).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
        names, items = [r[0] for r in rows], [split_words(r[1]) for r in rows]
        index = rarest_words(items, count_words(docs, {w for x in items for w in x}))
        shared = docs.sparkSession.sparkContext.broadcast((names, items, index))

        def prepare(shared=shared):
            names, items, index = shared.value

            def find(texts):
                out = []
                for text in texts:
                    words = split_words(text)
                    hits, found = find_items(words, items, index)
                    out.append({"n_words": len(words), "hits": sorted(hits), "items": sorted({names[i] for i in found})})
                return out

            return find

        if not block:
            more = [*keep, "_whole"] if blocks > 1 else keep
            marked = with_text_column(docs.withColumn("_whole", F.col("text")) if blocks > 1 else docs, more, "found", FOUND, prepare)
        else:
            before = marked.withColumnRenamed("found", "_before")
            marked = with_text_column(before, before.columns, "found", FOUND, prepare, "_whole").withColumn(
                "found", F.struct("found.n_words", F.array_union("_before.hits", "found.hits").alias("hits"), F.array_union("_before.items", "found.items").alias("items"))
            ).drop("_before")
        if block < blocks - 1:
            marked.write.parquet(f"{folder}/{block}")
            marked = docs.sparkSession.read.parquet(f"{folder}/{block}")
    return marked.drop("_whole")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` without a benchmark window, with their columns as they were.

    Null texts have no words and stay. An empty table, or an empty benchmark, changes nothing.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return mark_contamination(packed, benchmark, folder, ["row"]).where(F.size("found.hits") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words and items of the benchmark that it repeats."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = mark_contamination(docs, benchmark, work_dir(spark, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"),
    )
