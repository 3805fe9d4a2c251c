"""Write pages to WARC archives and assemble the archives' records into captures.

A capture is a request, a response (or a revisit, where an earlier response had the same
payload) and a metadata record. Request and metadata name the response in WARC-Concurrent-To;
``captures`` joins the three on it and gives one nested row per response or revisit.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.storage import open_store
from tidelake.llm.tokens import rows
from tidelake.session import read_table, work_dir

#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "type string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_bytes long, payload_digest string, fields map<string,string>, payload binary"


def plan_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``first_page``: the smallest page_id among equal payloads, null if too short.

    Digests are counted before they meet, so a payload that many pages share stays spread out.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long = hashed.where(F.octet_length("html") >= LEAST_REVISIT)
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    return hashed.join(firsts, "digest", "left")


def _record(kind: str, record_id: str, uri: str, content_type: str, block: bytes, **more: str | None) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": uri}
    head |= {f"WARC-{k.replace('_', '-')}": v for k, v in more.items() if v is not None}
    head |= {"Content-Type": content_type, "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 4)


def _record_id(page_id: int | None, digest: str, kind: str = "response") -> str:
    return f"<{uuid.UUID(hashlib.sha256(f'{page_id}:{digest}:{kind}'.encode()).hexdigest()[:32]).urn}>"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write three records per row of ``pages`` (page_id, url, html); returns the archives' names.

    A null html is an empty payload, a null url an empty one. The returned table is stored, and
    only archives that it names belong to the result, so a task may run twice.
    """

    def write(batches):
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for page_id, url, html, digest, first in rows(batches, "page_id", "url", "html", "digest", "first_page"):
                uri, body = " ".join((url or "").split()), html.encode()
                revisit = first is not None and first != page_id
                own = _record_id(page_id, digest)
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                facts = f"page-id: {'' if page_id is None else page_id}\r\n" + (f"refers-to-page: {first}\r\n" if revisit else "")
                out.write(_record("request", _record_id(page_id, digest, "request"), uri, "application/http; msgtype=request", f"GET {uri} HTTP/1.1\r\n\r\n".encode(), Concurrent_To=own))
                out.write(_record(
                    "revisit" if revisit else "response", own, uri, "application/http; msgtype=response", http if revisit else http + body,
                    Payload_Digest=f"sha256:{digest}", Refers_To=_record_id(first, digest) if revisit else None, Profile=REVISIT_PROFILE if revisit else None,
                ))
                out.write(_record("metadata", _record_id(page_id, digest, "metadata"), uri, "application/warc-fields", facts.encode(), Concurrent_To=own))
                n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], ["file", "n_pages"])

    plan_revisits(pages).mapInArrow(write, "file string, n_pages long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def _fields(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode(errors="replace").split("\r\n")) if v}


def parse_records(stream, with_payload: bool):
    """The records of an uncompressed WARC stream, one at a time, as values of ``RECORD``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        head = b""
        while (line := stream.readline()) not in (b"\r\n", b""):
            head += line
        head = _fields(head)
        block = stream.read(int(head["content-length"]))
        if len(block) < int(head["content-length"]):
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        kind, fields, payload = head.get("warc-type"), {}, block
        if "http" in head.get("content-type", ""):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http.partition(b"\r\n")[2])
        elif head.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        stated = head.get("warc-payload-digest", "").removeprefix("sha256:")
        if kind == "revisit":
            digest, size = stated, int(fields.get("content-length", 0))
        elif kind == "response" and len(stated) == 64 and stated != digest:
            raise ValueError(f"payload of {head.get('warc-record-id')} doesn't match its digest")
        yield kind, head.get("warc-record-id"), head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"), size, digest, fields, payload if with_payload else None


def read_records(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """All records of the archives named in ``file``, one task per few archives."""
    names = [x.split(" ")[0] for x in RECORD.split(", ")]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]

    def batch(found):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    def read(batches):
        store, base = open_store(folder)
        for (file,) in rows(batches, "file"):
            found, held = [], 0
            with store.open_input_file(f"{base}/{file}") as raw, gzip.open(raw) as stream:
                for record in parse_records(stream, with_payload):
                    found.append((*record[:7], list(record[7].items()), record[8]))
                    held += len(record[8] or b"") + 500
                    if held > 4_000_000:
                        yield batch(found)
                        found, held = [], 0
            if found:
                yield batch(found)

    # By number: a name is short and its archive is not, so the partitions mustn't be merged.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("file").repartition(tasks, "file").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested.

    Store ``records`` first: they are read once for each type, and Spark picks its joins by
    their size, which it can't tell from a list of archives.

    A response without a request or metadata has null there. Where several name the same
    response, one of each stays.
    """
    request = records.where("type = 'request'").groupBy("concurrent_to").agg(F.min(F.struct("record_id", "target_uri")).alias("request"))
    metadata = records.where("type = 'metadata'").groupBy("concurrent_to").agg(F.first("fields").alias("metadata"))
    response = records.where("type in ('response', 'revisit')").select("record_id", F.struct("type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "fields", "payload").alias("response"))
    named = request.join(metadata, "concurrent_to", "full").withColumnRenamed("concurrent_to", "record_id")
    return response.join(named, "record_id", "left")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and give one row per capture."""
    folder = work_dir(spark, "warc")
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    read_records(archives, folder).write.parquet(f"{folder}/records")
    found = captures(spark.read.parquet(f"{folder}/records"))
    return found.select(
        F.expr("try_cast(metadata['page-id'] as long)").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.expr("try_cast(metadata['refers-to-page'] as long)").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
    )
