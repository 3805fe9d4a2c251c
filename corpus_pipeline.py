"""Clean a corpus and pack it for training, one operator after the other.

Quality rules drop poor documents, near duplicates keep one document of each group, documents
with benchmark passages go, secrets in the rest are redacted, and what remains is packed into
windows of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm import decontamination, near_duplicates, packing, quality, secrets
from tidelake.session import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"), work_dir(spark, "quality"))


def keep_first(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_first(docs, work_dir(spark, "simhash"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), work_dir(spark, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _, network = secrets.train_on_documents(docs, work_dir(spark, "secrets"))
    return secrets.redact(docs, network)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, work_dir(spark, "pieces"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to all documents; each stage's result is written and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
