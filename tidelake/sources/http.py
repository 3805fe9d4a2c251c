"""Fetch HTTP endpoints for a table of requests, on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable
import urllib.error
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidelake.functions.columns import is_json_object, numbers_as_text

RESPONSE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
        StructField("attempts", IntegerType()),
    ]
)


def worth_another_try(status: int) -> bool:
    """Throttled, failing (500 to 599) or unreachable (0): a later call may succeed."""
    return status in (0, 429) or 500 <= status <= 599


def get(url: str, timeout: float) -> tuple[int, str]:
    """Status and body of one call; status 0 if the endpoint can't be reached."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError):
        return 0, ""


def fetch_responses(
    requests: DataFrame, attempts: int = 3, pause: float = 0.5, timeout: float = 30.0, partitions: int | None = None,
    fetch: Callable[[str, float], tuple[int, str]] = get,
) -> DataFrame:
    """GET each ``url`` of ``request_id, url`` rows; keep the final status and body.

    Throttled, failing or unreachable calls (status 0) are retried up to ``attempts``
    times with a growing pause. ``partitions`` sets how many tasks call the endpoint at
    once, and ``fetch`` makes one call, given url and timeout. Bodies are never logged. Evaluate
    once and store the result: each evaluation calls the endpoint again.
    """

    def run(batches):
        for batch in batches:
            ids, codes, bodies, tries = [], [], [], []
            for rid, url in zip(batch.column("request_id").to_pylist(), batch.column("url").to_pylist()):
                for attempt in range(1, attempts + 1):
                    code, body = fetch(url, timeout)
                    if not worth_another_try(code):
                        break
                    if attempt < attempts:
                        time.sleep(pause * attempt)
                ids.append(rid)
                codes.append(code)
                bodies.append(body)
                tries.append(attempt)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(codes, pa.int32()), pa.array(bodies, pa.string()),
                 pa.array(tries, pa.int32())],
                names=["request_id", "status_code", "body", "attempts"],
            )

    rows = requests.select("request_id", "url")
    if partitions:
        rows = rows.repartition(partitions)
    return rows.mapInArrow(run, RESPONSE_SCHEMA)


def decode_json(responses: DataFrame, schema: str, body: str = "body", status: str = "status_code") -> DataFrame:
    """Add ``decoded`` and ``answer``: successful JSON answers as columns of ``schema``.

    An answer is decoded if its status is 200 and its body is one complete JSON object, white
    space around it allowed; else ``answer`` is null. A path that it lacks is null, and numbers
    read as text keep their digits.
    """
    decoded = (F.col(status) == 200) & is_json_object(body)
    answer = F.when(F.col("decoded"), F.from_json(numbers_as_text(body), schema))
    return responses.withColumn("decoded", F.coalesce(decoded, F.lit(False))).withColumn("answer", answer)
