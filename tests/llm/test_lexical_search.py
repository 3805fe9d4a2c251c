"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidelake.llm import lexical_search

ROW = "{0} long, text string, rank int, n long, terms string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in found]


def rank_all(docs, items, top=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    asked, found = defaultdict(set), set()
    for item, text in items:
        asked[item].update(terms(text))
    for item, words in asked.items():
        scores = []
        for doc, c in counted:
            score = 0
            for w in words & set(c):
                m = 10 + 90 * sum(c.values()) * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc))
        found |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)}
    return found


def made_up(rng):
    words = ["".join(rng.choices("abcdé1", k=rng.randint(1, 5))) for _ in range(200)]
    weights = [1 / (i + 1) for i in range(200)]

    def text(size):
        return " ".join(rng.choices(words, weights, k=size))

    docs = [(i, text(rng.randint(1, 80))) for i in range(1500)]
    docs += [(5000 - i, docs[7][1]) for i in range(400)] + [(3, docs[3][1]), (3, docs[3][1]), (6000, text(200_000)), (None, docs[7][1])]
    docs += [(6001, None), (6002, ""), (6003, " ,\n"), (6004, "A_b-É é")]
    items = [(i, text(rng.randint(1, 30))) for i in range(20)] + [(20, docs[7][1]), (21, None), (22, "absent"), (5, "a b"), (None, "a"), (23, "É")]
    return docs, items


@pytest.mark.parametrize("one_pass", [True, False])
def test_ranks_equal_those_of_scoring_all(spark, scratch, monkeypatch, one_pass):
    docs, items = made_up(random.Random(4))
    if not one_pass:
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 800)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    docs_table = spark.createDataFrame([(*r, 1, 2, "x") for r in docs], ROW.format("doc_id")).repartition(3)
    items_table = spark.createDataFrame([(*r, 1, 2, "x") for r in items], ROW.format("item_id"))
    found = {tuple(r) for r in lexical_search.search(docs_table, items_table, scratch).collect()}
    assert found == rank_all(docs, items)


def test_reading_stops_before_the_lists_end(monkeypatch):
    rng = np.random.default_rng(1)
    docs, words = np.repeat(np.arange(20_000), 3), np.tile(np.arange(3), 20_000)
    shard = lexical_search.Shard(docs, words, rng.permutation(60_000) + 1, 3)
    looked_up = []
    monkeypatch.setattr(shard, "direct", lambda d, w, direct=shard.direct: looked_up.append(len(d)) or direct(d, w))
    found, scores = shard.best(np.arange(3), 3, 5)
    totals = np.bincount(docs, shard.impacts)
    assert sorted(scores) == sorted(totals)[-5:] and (totals[found] == scores).all()
    assert sum(looked_up) < 10_000


@pytest.mark.parametrize("empty", ["docs", "items"])
def test_empty_tables_give_no_rows(spark, scratch, empty):
    docs = spark.createDataFrame([] if empty == "docs" else [(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([] if empty == "items" else [(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items, scratch).collect() == []
