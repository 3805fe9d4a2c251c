"""Reject poor documents with cutoffs that provably spare good ones.

Each rule measures one thing and rejects what lies above a cutoff. The rules' cutoffs go up and
down together, on a ladder of fixed levels, and each language gets the strictest level that is safe.
An exact binomial test on documents labelled good shows whether a level rejects no more than the
allowed share of them. Levels are tested from the laxest on, up to the first that fails, so that the
tests of one ladder need no correction; the error is divided by the number of languages. So all
chosen cutoffs hold together with the stated confidence. A language with too few labels gets no
cutoffs and loses nothing: to allow 1 % in each of five languages takes 459 good documents of it.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.llm.texts import with_text_column
from tidelake.session import read_table, work_dir

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
LEVELS = 4
NAMES = [x.split()[0] for x in MEASURES.split(", ")]


def rules() -> dict[str, tuple[Column, list[float]]]:
    """Each rule's measure of a document and its cutoffs at each level, the laxest first."""
    words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines"))
    return {
        "symbols_a_word": (F.col("n_symbols") / words, [2.0, 1.0, 0.3, 0.1]),
        "repeated_lines": (F.col("n_dup_lines") / lines, [0.9, 0.7, 0.5, 0.3]),
        "long_words": (F.col("word_chars") / words, [15.0, 12.0, 10.0, 8.0]),
        "short_words": (-F.col("word_chars") / words, [-2.0, -2.5, -3.0, -3.5]),
    }


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in windows of ``size`` words that occur twice or more, the first included."""
    if len(words) <= size:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k : k + len(mixed)]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    places = np.flatnonzero(np.isin(mixed, twice)).tolist()
    found = Counter(tuple(words[i : i + size]) for i in places)
    covered = bytearray(len(words))
    for i in places:
        if found[tuple(words[i : i + size])] > 1:
            covered[i : i + size] = b"\1" * size
    return sum(covered)


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; a null text has no words."""
    text = text or ""
    words = text.encode().split()
    lines = Counter(x for x in text.split("\n") if x.strip(" \t\n\v\f\r"))
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return len(words), len(text) - blanks, sum(map(text.count, "#*$%&|<>")), lines.total() - len(lines), repeated_words(words), lines.total()


def with_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and, as ``measures``, what the rules need of ``text``."""
    return with_text_column(docs, keep, "measures", f"struct<{MEASURES}>".replace(" long", ":long"), lambda: lambda texts: [dict(zip(NAMES, measure(x))) for x in texts])


def chance_of_so_few(rejected: pd.Series, n: pd.Series, share: pd.Series) -> pd.Series:
    """P(at most ``rejected`` of ``n`` good documents rejected), if the true share were ``share``."""

    def tail(k: int, n: int, p: float) -> float:
        if k >= n * p:
            return 1.0
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
        return math.exp(max(logs)) * sum(math.exp(x - max(logs)) for x in logs)

    return pd.Series([tail(int(k), int(m), p) for k, m, p in zip(rejected, n, share)], dtype="float64")


def over(cutoff) -> Column:
    """Whether a document breaks any rule, given each rule's ``cutoff`` by its name."""
    found = F.lit(False)
    for name, (value, _) in rules().items():
        found = found | F.coalesce(value > cutoff(name), F.lit(False))
    return found


def safe_cutoffs(good: DataFrame, share: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """Per ``lang``, the strictest safe cutoffs, as the map ``cutoffs`` from rule to cutoff.

    ``good`` has a row per document labelled good: lang (null is a language) and measures.
    With ``confidence``, in every language all rules together reject at most ``share`` of good documents.
    """
    levels = [{name: ladder[i] for name, (_, ladder) in rules().items()} for i in range(LEVELS)]
    tried = F.array(*(
        F.struct(F.lit(i).alias("level"), F.create_map(*[F.lit(x) for pair in level.items() for x in pair]).alias("cutoffs"), over(lambda name, level=level: F.lit(level[name])).cast("int").alias("rejected"))
        for i, level in enumerate(levels)
    ))
    counts = good.select("lang", "measures.*").select("lang", F.inline(tried)).groupBy("lang", "level").agg(F.first("cutoffs").alias("cutoffs"), F.sum("rejected").alias("rejected"), F.count("*").alias("n"))
    langs = F.count("*").over(Window.partitionBy("level"))
    tested = counts.withColumn("p", F.pandas_udf(chance_of_so_few, "double")("rejected", "n", F.lit(share))).withColumn("passed", F.col("p") <= (1 - confidence) / langs)
    so_far = F.min("passed").over(Window.partitionBy("lang").orderBy("level"))
    return tested.withColumn("safe", so_far).where("safe").groupBy("lang").agg(F.max_by("cutoffs", "level").alias("cutoffs"))


def base_failed() -> Column:
    """Under 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with lang and the measures as columns."""
    safe = cutoffs.select(F.col("lang").alias("_lang"), F.col("cutoffs").alias("_cutoffs"))
    found = measured.join(safe, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("base_failed", base_failed())
    rejected = F.col("base_failed") | over(lambda name: F.col("_cutoffs")[name])
    return found.withColumn("kept", ~rejected).drop("_lang", "_cutoffs")


def measured_and_cutoffs(docs: DataFrame, labels: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Measure all ``docs`` once, keep that in ``folder`` without texts, and choose cutoffs on labels."""
    spark = docs.sparkSession
    with_measures(docs, "doc_id", "lang").write.parquet(f"{folder}/measures")
    measured = spark.read.parquet(f"{folder}/measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    passed = measured.select("doc_id", "lang", "measures", "measures.*").where(~base_failed())
    safe_cutoffs(passed.join(good, "doc_id", "left_semi").select("lang", "measures")).write.parquet(f"{folder}/cutoffs")
    return measured, spark.read.parquet(f"{folder}/cutoffs")


def keep_good(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were.

    Null and empty texts have no words and go. An empty table stays one, and without labels only the
    fixed rule counts.
    """
    _, cutoffs = measured_and_cutoffs(docs, labels, folder)
    packed = docs.select(F.struct(*docs.columns).alias("row"), "lang", "text")
    return judge(with_measures(packed, "row", "lang").select("row", "lang", "measures.*"), cutoffs).where("kept").select("row.*")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs fitted on its labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    measured, cutoffs = measured_and_cutoffs(docs, labels, work_dir(spark, "quality"))
    return judge(measured.select("doc_id", "lang", "measures.*"), cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
