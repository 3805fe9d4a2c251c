import hashlib
import io
import os
import zipfile

import pandas as pd
from tidelake.operators.files import existing_files, new_files
from tidelake.sources.archives import unzip_archives


def test_new_and_existing_split_the_files(spark):
    files = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "c.csv"), (4, "B.csv"), (5, None)], "i int, base string")
    zone = spark.createDataFrame([("a.csv",), ("a.csv",), ("x/b.csv",), ("B.csv",)], "name string")
    new = {r.i for r in new_files(files, zone).collect()}
    old = [r.i for r in existing_files(files, zone).collect()]
    assert sorted(old) == [1, 4] and new == {2, 3, 5}


def test_unzip_round_trip(spark):
    buf = io.BytesIO()
    members = {"a.csv": b"x,y\r\n", "sub/n.csv": b"", "../escape.csv": b"z"}
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in members.items():
            zf.writestr(k, v)
    df = spark.createDataFrame([(1, 0, "o/d", buf.getvalue())], "fetch_id long, ordinal int, ref string, content binary")
    out = {r.member: (bytes(r.content), r.unsafe) for r in unzip_archives(df).collect()}
    assert {k: v[0] for k, v in out.items()} == members
    assert out["../escape.csv"][1] and not out["a.csv"][1]


def _fits(fields):
    def num(v, kind):
        if v == "":
            return True
        try:
            kind(v)
            return True
        except ValueError:
            return False

    return len(fields) == 4 and all(
        num(v, k) for v, k in zip(fields, [int, int, float, float])
    ) and all(v == "" or v.lstrip("-").isdigit() for v in fields[:2])
