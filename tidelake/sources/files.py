"""File folders and storage zones read as DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.storage import open_store

#: What the names of files start with while they are being landed.
UNFINISHED = ".landing-"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def _listing(spark: SparkSession, root: str, nested: bool) -> DataFrame:
    """``name`` (relative to ``root``) and ``size_bytes`` of all files, whatever their names start with.

    One task lists ``root`` itself; the folders in it are dealt out and walked side by side.
    """

    def found(store, base: str, folder: str):
        """Files and folders in ``folder``, named relative to ``base``; folders have no size."""
        from pyarrow import fs

        inside = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        for at in range(0, len(inside), 10_000):
            part = [x for x in inside[at : at + 10_000] if x.type == fs.FileType.Directory or not x.base_name.startswith(UNFINISHED)]
            sizes = pa.array([None if x.type == fs.FileType.Directory else x.size for x in part], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([x.path[len(base) + 1 :] for x in part], pa.string()), sizes], ["name", "size_bytes"])

    def top(batches):
        store, base = open_store(root)
        if sum(batch.num_rows for batch in batches):
            yield from found(store, base.rstrip("/"), base.rstrip("/"))

    def walk(batches):
        store, base = open_store(root)
        base = base.rstrip("/")
        waiting = []
        for batch in batches:
            waiting.append(batch)
            while waiting:
                here = waiting.pop()
                yield here.filter(here.column(1).is_valid())
                for name in here.filter(here.column(1).is_null()).column(0).to_pylist():
                    waiting += found(store, base, f"{base}/{name}")

    listed = spark.range(0, 1, numPartitions=1).mapInArrow(top, "name string, size_bytes long")
    if not nested:
        return listed.where(F.col("size_bytes").isNotNull())
    # By number: names are short and folders may be deep, so the partitions mustn't be merged.
    return listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name").mapInArrow(walk, "name string, size_bytes long")


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add the bytes of each file as ``content`` to ``name, length``, one file in memory at a time."""

    def run(batches):
        store, base = open_store(root)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                with store.open_input_stream(f"{base.rstrip('/')}/{row.column(0)[0].as_py()}", compression=None) as f:
                    yield pa.RecordBatch.from_arrays([*row.columns, pa.array([f.read()], pa.binary())], ["name", "length", "content"])

    # By number: a name is short and its file is not, so the partitions mustn't be merged.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("name", "length").repartition(tasks, "name").mapInArrow(run, "name string, length long, content binary")


def scan_files(spark: SparkSession, root: str, pattern: str = r"\.csv$") -> DataFrame:
    """``name, length`` of the files directly in ``root`` whose names match ``pattern`` (case-sensitive).

    ``with_content`` adds the bytes of those that are wanted.
    """
    return _listing(spark, root, False).where(F.col("name").rlike(pattern)).withColumnRenamed("size_bytes", "length")


def list_objects(spark: SparkSession, zone_root: str) -> DataFrame:
    """``name, size_bytes`` of every object under a zone, nested ones included, named relative to it.

    A zone that does not exist yet lists nothing. Files that a landing has not finished are left out.
    """
    return _listing(spark, zone_root, True)
