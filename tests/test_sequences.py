"""Bucketed ordered scans agree with a plain sequential loop, hot keys included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidelake.operators.gate import gate_firings
from tidelake.operators.sequences import with_previous
from tidelake.operators.sessions import sessionize
from tidelake.streaming.gate import gate_stream


def brute_gate(rows):
    fired, seen, count = [], {}, {}
    for key, inp, uid in rows:
        s = seen.setdefault(key, set())
        s.add(inp)
        if s >= {"a", "b"}:
            count[key] = count.get(key, 0) + 1
            fired.append((key, count[key], uid))
            seen[key] = set()
    return sorted(fired)


def test_gate_examples(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    seqs = {1: "aaa", 2: "aabb", 3: "abba", 4: "ababa", 5: "acbc"}
    rows = []
    uid = 0
    for key, s in seqs.items():
        for i, ch in enumerate(s):
            uid += 1
            rows.append((key, {"c": "c"}.get(ch, ch), uid, t0 + dt.timedelta(minutes=50 * i)))
    df = spark.createDataFrame(rows, "k long, inp string, uid long, ts timestamp")
    got = gate_firings(df, "k", "inp", ("a", "b"), ["ts", "uid"], F.date_trunc("hour", "ts"))
    counts = {}
    for r in got.collect():
        counts[r.k] = counts.get(r.k, 0) + 1
    assert counts == {2: 1, 3: 2, 4: 2, 5: 1}


def test_gate_matches_sequential_loop(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for uid in range(3000):
        key = 0 if rng.random() < 0.4 else rng.randrange(20)  # key 0 is hot
        rows.append((key, rng.choice("aab"), uid, t0 + dt.timedelta(minutes=rng.randrange(6000))))
    df = spark.createDataFrame(rows, "k long, inp string, uid long, ts timestamp")
    got = gate_firings(df, "k", "inp", ("a", "b"), ["ts", "uid"], F.date_trunc("hour", "ts"))
    ordered = sorted(rows, key=lambda r: (r[3], r[2]))
    want = brute_gate([(k, inp, uid) for k, inp, uid, _ in ordered])
    assert sorted((r.k, r.firing_no, r.uid) for r in got.collect()) == want


def test_previous_rows_cross_buckets_without_a_join(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([None, "hot", "hot", "hot", *"abcdefgh"]), start + dt.timedelta(hours=rng.randrange(400)), i, rng.choice([None, "x", "y"])) for i in range(2000)]
    rows += [("a", None, 2000, "x"), ("a", None, 2001, None), ("alone", start, 2002, "x")]
    before, want = {}, {}
    for key, _, i, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or start, r[2])):
        want[i] = before.get(key, (None, None))
        before[key] = (i, v)
    df = spark.createDataFrame(rows, "k string, ts timestamp, i long, v string")
    found = with_previous(df, ["k"], ["ts", "i"], F.date_trunc("day", "ts"), ["i", "v"])
    assert found.columns == ["k", "ts", "i", "v", "prev_i", "prev_v"]
    assert sorted((r.i, (r.prev_i, r.prev_v)) for r in found.collect()) == sorted(want.items())
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_gate_of_three_inputs_cut_into_batches(spark, scratch):
    rng, start, rows, seen, want = random.Random(9), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), [], {}, []
    names = ("x", "y", "z")
    for i in range(900):
        rows.append((rng.choice([None, 0, 0, *range(1, 9)]), rng.choice([*names, "other"]), i, start + dt.timedelta(minutes=7 * (i // 3))))
        tenant, name, *_ = rows[-1]
        held, fired = seen.setdefault(tenant, (set(), []))
        held |= {name} & set(names)
        if len(held) == 3:
            held.clear()
            fired.append(i)
            want.append((tenant, len(fired), i))
    schema = "tenant_id long, dataset string, update_id long, arrived_ts timestamp"
    for at in range(0, 900, 250):
        spark.createDataFrame(rows[at : at + 250], schema).coalesce(1).write.mode("append").parquet(scratch + "/in")
        gate_stream(spark.readStream.schema(schema).parquet(scratch + "/in"), scratch + "/out", scratch + "/log", names).awaitTermination()
    found = spark.read.parquet(scratch + "/out").select("tenant_id", "firing_no", "update_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_sessions_match_sequential_loop(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("hot" if rng.random() < 0.5 else f"u{rng.randrange(10)}", t0 + dt.timedelta(minutes=rng.choice([rng.randrange(3000), 30 * rng.randrange(100)])), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, event_ts timestamp, event_id long")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    want = []
    for user in sorted({r[0] for r in rows}):
        evs = sorted((ts, i) for u, ts, i in rows if u == user)
        sessions = []
        for ts, _ in evs:
            if sessions and ts - sessions[-1][1] <= dt.timedelta(minutes=30):
                sessions[-1][1] = ts
                sessions[-1][2] += 1
            else:
                sessions.append([ts, ts, 1])
        want += [(user, n + 1, s, e, c) for n, (s, e, c) in enumerate(sessions)]
    norm = lambda rs: sorted((u, n, s.astimezone(dt.timezone.utc), e.astimezone(dt.timezone.utc), c) for u, n, s, e, c in rs)
    assert norm(got) == norm(want)
