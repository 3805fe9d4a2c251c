"""Loads cut anywhere, and text that must come through unchanged. All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from tidelake.functions.columns import numbers_as_text
from tidelake.plans import updates
from tidelake.sinks.text import append_text
from tidelake.sources.text import read_text_dataset


@pytest.mark.parametrize("job, table", [(updates.dataset_latest_update, "dataset_updates")
                                        ])
def test_loads_cut_anywhere_give_the_table_of_one_load(spark, tables_dir, scratch, job, table):
    rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    whole = sorted(map(str, job(spark, tables_dir).collect()))
    parts = {"late": "k % 3 = 1", "overlapping": "k % 3 < 2", "rest": "k % 3 <> 1", "again": "true"}
    key = "update_id" if table == "dataset_updates" else "request_id"
    for name, chosen in parts.items():
        rows.withColumn("k", F.col(key)).where(chosen).drop("k").write.parquet(f"{scratch}/{name}/{table}.parquet")
        found = job(spark, f"{scratch}/{name}", f"{scratch}/table")
        if name in ("rest", "again"):
            assert sorted(map(str, found.collect())) == whole


def test_numbers_keep_their_text(spark):
    numbers = ["1.50", "1e3", "-0.0", "9" * 50]
    texts = ['a: 12, "b" \\ 3', "x" * 20_000 + '\\"' * 5_000, "", "-1"]
    body = '{"n":[' + " , ".join(numbers) + '],"t":' + json.dumps(texts) + ',"o":{"k1":true,"k2":null}}'
    found = json.loads(spark.createDataFrame([(body,)], "b string").select(numbers_as_text("b")).first()[0])
    assert found == {"n": numbers, "t": texts, "o": {"k1": True, "k2": None}}


def user_body(password):
    return f'{{"results": [{{"name": {{"first": "A", "last": "B"}}, "location": {{"country": "C"}}, "login": {{"username": "u", "password": {password}}}, "email": ""}}]}}'


def test_lines_and_dataset_names_stay_as_they_are(spark, scratch):
    lines = [("007", "a\rb"), ("007", ""), ("1e3", "c\r"), ("x", " d \t")]
    append_text(spark.createDataFrame(lines, "dataset string, line string"), scratch + "/lines")
    assert sorted((r.dataset, r.value) for r in read_text_dataset(spark, scratch + "/lines").collect()) == sorted(lines)
