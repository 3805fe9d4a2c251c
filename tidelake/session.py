"""Session settings and shared storage locations.

Jobs compute calendar dates and hours in UTC, so they pin the session time zone.
Anything a job writes for its own use (staging files, report tables, stream
checkpoints) goes under the shared folder named by ``spark.checkpoint.dir``, never a
machine-local temporary folder, so that lost executors and restarted drivers find it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Make the session compute dates, hours and text stamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def allow_repeated_keys(spark: SparkSession) -> SparkSession:
    """Make the session read JSON objects that repeat a key, with the key's last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tidelake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one input table (one Parquet dataset per table name)."""
    return spark.read.parquet(table_path(tables_dir, name))
