"""Dataset archives: download them into staging and expand their members.

Both run on the executors with ``mapInArrow``; rows carry only paths and bytes of one
archive at a time, never a whole collection through the driver.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import shutil
import time
import urllib.parse
import urllib.request
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ..functions.storage import open_store

#: Members are passed on once they take this much memory.
BATCH_BYTES = 16_000_000

MEMBER_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("ordinal", IntegerType()),
        StructField("ref", StringType()),
        StructField("member", StringType()),
        StructField("content", BinaryType()),
        StructField("unsafe", BooleanType()),
    ]
)


def is_unsafe_name(name: str) -> bool:
    """Absolute member names and names with a '..' segment would escape staging."""
    return name.startswith("/") or ".." in name.split("/")


def _members(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            fid, ordinal, ref, data = (c[row].as_py() for c in batch.columns)
            try:
                with zipfile.ZipFile(io.BytesIO(data or b"")) as zf:
                    for info in zf.infolist():
                        if not info.is_dir():
                            yield fid, ordinal, ref, info.filename, zf.read(info), is_unsafe_name(info.filename)
            except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError) as err:
                raise ValueError(f"corrupt archive of dataset {ref}: {err}") from None


def _expand(batches):
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.binary(), pa.bool_()]

    def batch(found):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], MEMBER_SCHEMA.fieldNames())

    found, held = [], 0
    for member in _members(batches):
        found.append(member)
        held += len(member[4]) + 200
        if held > BATCH_BYTES:
            yield batch(found)
            found, held = [], 0
    if found:
        yield batch(found)


def unzip_archives(archives: DataFrame) -> DataFrame:
    """Expand ``fetch_id, ordinal, ref, content`` (zip bytes) into one row per member.

    Names and bytes are kept exactly; ``unsafe`` marks names that must never be
    written outside staging. A corrupt archive fails the job, naming its dataset.
    """
    return archives.select("fetch_id", "ordinal", "ref", "content").mapInArrow(_expand, MEMBER_SCHEMA)


def expand_and_report(archives: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Expand ``archives`` once into ``folder``; returns all members, and ``ref, member`` of the unsafe ones."""
    unzip_archives(archives).write.parquet(f"{folder}/members")
    members = archives.sparkSession.read.parquet(f"{folder}/members")
    members.where("unsafe").select("ref", "member").distinct().write.parquet(f"{folder}/unsafe")
    return members, archives.sparkSession.read.parquet(f"{folder}/unsafe")


FETCH_SCHEMA = StructType(
    [
        StructField("ordinal", IntegerType()),
        StructField("ref", StringType()),
        StructField("path", StringType()),
        StructField("length", LongType()),
    ]
)


def _download(base_url: str, staging: str, attempts: int, pause: float):
    def run(batches):
        filesystem, root = open_store(staging)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            cols = {k: [] for k in FETCH_SCHEMA.fieldNames()}
            for ordinal, ref in zip(batch.column("ordinal").to_pylist(), batch.column("ref").to_pylist()):
                url = base_url.rstrip("/") + "/" + urllib.parse.quote(ref) + ".zip"
                name = f"{ordinal:06d}-{ref.replace('/', '__')}.zip"
                for attempt in range(1, attempts + 1):
                    try:
                        with urllib.request.urlopen(url, timeout=60) as resp, filesystem.open_output_stream(posixpath.join(root, name)) as f:
                            shutil.copyfileobj(resp, f, 1 << 20)
                            length = f.tell()
                        break
                    except Exception as err:
                        if attempt == attempts:
                            raise RuntimeError(f"download of dataset {ref} failed: {err}") from None
                        time.sleep(pause * attempt)
                for k, v in zip(cols, [ordinal, ref, posixpath.join(staging, name), length]):
                    cols[k].append(v)
            yield pa.RecordBatch.from_pydict(
                cols, schema=pa.schema([("ordinal", pa.int32()), ("ref", pa.string()),
                                        ("path", pa.string()), ("length", pa.int64())])
            )

    return run


def fetch_archives(refs: DataFrame, base_url: str, staging: str, attempts: int = 3, pause: float = 1.0) -> DataFrame:
    """Download ``<base_url>/<ref>.zip`` for each ``ordinal, ref`` row into ``staging``.

    Each download is retried up to ``attempts`` times; a dataset that still fails
    fails the job with its name, before anything downstream lands. Returns the staged
    paths; evaluate it once (write the result) since it performs the downloads.
    """
    return refs.select("ordinal", "ref").mapInArrow(_download(base_url, staging, attempts, pause), FETCH_SCHEMA)
