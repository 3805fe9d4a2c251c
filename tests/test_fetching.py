"""Archives that are damaged or missing, and endpoints that fail. All names and bodies are made up."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from tidelake.sources.archives import expand_and_report, fetch_archives
from tidelake.sources.http import decode_json, fetch_responses
from tidelake.sources.pages import read_pages

ARCHIVE = "fetch_id long, ordinal int, ref string, content binary"


def zipped(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


def test_damaged_member_names_its_dataset(spark, tmp_path):
    data = bytearray(zipped(a=bytes(range(256)) * 40))
    data[40:60] = b"\xff" * 20  # deliberately corrupted
    archives = spark.createDataFrame([(1, 0, "maker/broken", data)], ARCHIVE)
    with pytest.raises(Exception, match="corrupt archive of dataset maker/broken"):
        expand_and_report(archives, str(tmp_path / "out"))


def test_unsafe_names_are_reported_with_their_dataset(spark, tmp_path):
    rows = [(1, 0, "maker/good", zipped(**{"a.csv": b"1"})), (1, 1, "maker/bad", zipped(**{"../b.csv": b"2", "c..csv": b""}))]
    members, unsafe = expand_and_report(spark.createDataFrame(rows, ARCHIVE), str(tmp_path / "out"))
    assert {(r.member, bytes(r.content)) for r in members.collect()} == {("a.csv", b"1"), ("../b.csv", b"2"), ("c..csv", b"")}
    assert [tuple(r) for r in unsafe.collect()] == [("maker/bad", "../b.csv")]


def test_download_copies_bytes_and_names_what_fails(spark, tmp_path):
    (tmp_path / "one.zip").write_bytes(b"x" * 3_000_000)
    staging = str(tmp_path / "staging")
    found = fetch_archives(spark.createDataFrame([(0, "one")], "ordinal int, ref string"), tmp_path.as_uri(), staging).collect()
    assert [(r.ref, r.length) for r in found] == [("one", 3_000_000)]
    assert (tmp_path / "staging" / "000000-one.zip").read_bytes() == b"x" * 3_000_000
    missing = spark.createDataFrame([(0, "two")], "ordinal int, ref string")
    with pytest.raises(Exception, match="download of dataset two failed"):
        fetch_archives(missing, tmp_path.as_uri(), staging, attempts=2, pause=0).collect()


def test_calls_are_retried_only_where_that_can_help(spark):
    def answers():
        calls = {}

        def fetch(url, timeout):
            calls[url] = calls.get(url, 0) + 1
            return {"busy": (429, "") if calls[url] < 3 else (200, "ok"), "down": (500, "error"), "gone": (404, "none")}[url]

        return fetch

    requests = spark.createDataFrame([(1, "busy"), (2, "down"), (3, "gone")], "request_id long, url string").coalesce(1)
    found = fetch_responses(requests, pause=0, fetch=answers()).collect()
    assert sorted(map(tuple, found)) == [(1, 200, "ok", 3), (2, 500, "error", 3), (3, 404, "none", 1)]


def test_all_failing_statuses_are_retried(spark):
    requests = spark.createDataFrame([(i, str(i)) for i in (0, 200, 204, 301, 429, 499, 500, 507, 599, 600)], "request_id long, url string")
    found = fetch_responses(requests, pause=0, fetch=lambda url, timeout: (int(url), "")).collect()
    assert {r.status_code for r in found if r.attempts == 3} == {0, 429, 500, 507, 599} and {r.attempts for r in found} == {1, 3}


def test_answers_become_columns_of_the_callers_schema(spark):
    bodies = {
        ' {"info": {"seed": 1.50}, "results": [{"login": {"username": "a\\n"}}, {}, {"login": null}]} ': ("1.50", ["a\n", None, None]),
        '{"results": []}': (None, []), '{"info": 3}': (None, None), '{"info": {"seed": "x"': None, '{"a": 1} x': None, "<html>": None, "": None, "[1]": None,
    }
    rows = spark.createDataFrame([(b, 200) for b in bodies] + [('{"results": []}', 500), (None, 200), ("{}", None)], "body string, status_code int")
    found = decode_json(rows, "info struct<seed: string>, results array<struct<login: struct<username: string>>>")
    seed, names = F.col("answer.info.seed"), F.col("answer.results.login.username")
    got = [(r.decoded, r.seed, r.names) for r in found.select("decoded", seed.alias("seed"), names.alias("names")).collect()]
    assert got == [(b is not None, *(b or (None, None))) for b in bodies.values()] + [(False, None, None)] * 3


@pytest.mark.parametrize("entries", [0, 1, 19, 20, 21, 160, 333])
def test_a_paged_list_is_read_to_its_end(spark, entries):
    def read_page(number):
        return [(f"entry {i}",) for i in range(entries)][20 * number - 20 : 20 * number]

    found = read_pages(spark, read_page, "ref string", readers=3).collect()
    assert sorted((r.page * 20 - 20 + r.pos, r.ref) for r in found) == [(i + 1, f"entry {i}") for i in range(entries)]


def test_a_page_that_fails_fails_the_query(spark):
    def read_page(number):
        if number == 3:
            raise OSError("page 3 is gone")
        return [(number,)] * 20 if number < 5 else []

    with pytest.raises(Exception, match="page 3 is gone"):
        read_pages(spark, read_page, "n int").collect()
