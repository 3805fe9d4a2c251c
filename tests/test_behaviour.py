"""Jobs over user behaviour agree with plain loops, on made-up events with ties and one hot user."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tidelake.plans import behaviour

DAY = dt.timedelta(days=1)
SCHEMA = ("event_id long, property_id long, event_name string, event_ts timestamp, received_ts timestamp, user_pseudo_id string, "
          "session_id long, page_location string, engagement_ms long, event_value double, params string")
PAGES = ["https://a.example/x?utm_campaign=c1", "https://a.example/x?b=1&utm_campaign=c%202&utm_campaign=c3#utm_campaign=c4",
         "https://a.example/y?utm_campaign=&utm_campaign=c5", "https://a.example/#?utm_campaign=c6", "https://a.example/y?xutm_campaign=c7", "?utm_campaign=c=8", None, None]


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Events as (id, property, name, time, user, page, ms, value), and the folder with their table."""
    rng, start, kept, rows = random.Random(5), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), [], []
    for i in range(2500):
        user = rng.choice(["hot", "hot", None, *(f"u{rng.randrange(60)}" for _ in range(4))])
        name = rng.choice([*behaviour.FUNNEL, "page_view", "Purchase", None])
        at = start + dt.timedelta(minutes=15 * rng.randrange(4 * 24 * 90))  # few moments, so that many are equal
        value = rng.choice([None, 5.0, -2.0]) if name == "purchase" else None
        kept.append((i, rng.randrange(3), name, at, user, rng.choice(PAGES), rng.choice([None, 500]), value))
        for late in range(1 + (rng.random() < 0.2)):  # a later delivery with another name doesn't count
            rows.append((i, kept[-1][1], "purchase" if late else name, at, at + late * DAY, user, None, kept[-1][5], kept[-1][6], value, None))
    rng.shuffle(rows)
    folder = str(tmp_path_factory.mktemp("events"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/web_events.parquet")
    zones = [(0, "A", "Asia/Tokyo", "JPY"), (1, "B", "No/Where", "EUR")]
    spark.createDataFrame(zones, "property_id long, display_name string, time_zone string, currency string").write.parquet(folder + "/properties.parquet")
    return kept, folder


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_campaigns(spark, events):
    kept, folder = events
    campaigns = dict(zip(PAGES, ["c1", "c%202", None, None, None, "c=8", None, None]))
    count, revenue = Counter(), Counter()
    for _, _, name, at, user, _, _, value in kept:
        if name == "purchase":
            seen = [(t, i, campaigns[page]) for i, _, _, t, u, page, _, _ in kept if user and u == user and campaigns[page] and at - 30 * DAY <= t <= at]
            count[max(seen)[2] if seen else None] += 1
            revenue[max(seen)[2] if seen else None] += value or 0
    assert found(behaviour.campaign_attribution(spark, folder)) == sorted(((c, n, revenue[c]) for c, n in count.items()), key=repr)


def test_funnel(spark, events):
    kept, folder = events
    users = Counter()
    for key in {(p, u) for _, p, _, _, u, *_ in kept if u}:
        at = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)
        for step, wanted in enumerate(behaviour.FUNNEL, 1):
            times = [t for _, p, name, t, u, *_ in kept if (p, u) == key and name == wanted and t >= at]
            if not times:
                break
            at = min(times)
            users[key[0], step] += 1
    want = [(p, s, name, users[p, s], users[p, s] / users[p, 1]) for p in range(3) for s, name in enumerate(behaviour.FUNNEL, 1)]
    assert len(set(users.values())) > 4
    assert found(behaviour.purchase_funnel(spark, folder)) == sorted(want, key=repr)


def test_funnel_of_a_property_without_users(spark, events, tmp_path):
    row = (1, 7, "purchase", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None, None, None, None, None, None)
    spark.createDataFrame([row], SCHEMA).write.parquet(f"{tmp_path}/web_events.parquet")
    assert found(behaviour.purchase_funnel(spark, str(tmp_path))) == [(7, i, name, 0, None) for i, name in enumerate(behaviour.FUNNEL, 1)]


def test_revenue_by_local_day(spark, events):
    kept, folder = events
    total = defaultdict(lambda: [0, 0, 0.0])
    for _, p, name, at, _, _, _, value in kept:
        if name == "purchase" and value is not None:
            day = total[p, (at + dt.timedelta(hours=9 * (p == 0))).date(), {0: "JPY", 1: "EUR"}.get(p)]
            day[value < 0] += 1
            day[2] += value
    assert found(behaviour.property_revenue_daily(spark, folder)) == sorted(((*k, *v) for k, v in total.items()), key=repr)


def test_cohorts(spark, events):
    kept, folder = events
    weeks = defaultdict(set)
    for _, _, _, at, user, *_ in kept:
        if user:
            weeks[user].add(at.date() - at.weekday() * DAY)
    sizes = Counter(min(w) for w in weeks.values())
    users = Counter((min(w), (each - min(w)).days // 7) for w in weeks.values() for each in w)
    assert found(behaviour.retention_cohorts(spark, folder)) == sorted(((c, n, users[c, n], sizes[c]) for c, n in users), key=repr)


def test_active_users(spark, events):
    kept, folder = events
    active = {(p, user, at.date()) for _, p, _, at, user, *_ in kept if user}
    want, latest = [], max(d for *_, d in active)
    for p in range(3):
        day = min(d for q, _, d in active if q == p)
        while day <= latest:
            users = [len({u for q, u, d in active if q == p and day - n * DAY < d <= day}) for n in behaviour.ACTIVE_DAYS]
            want += [(p, day, *users)] * (users[-1] > 0)
            day += DAY
    assert found(behaviour.rolling_active_users(spark, folder)) == sorted(want, key=repr)


def test_landing_pages(spark, events):
    kept, folder = events
    pages = defaultdict(lambda: [0, 0, 0.0, 0, 0.0])
    for key in {(p, u) for _, p, _, _, u, *_ in kept if u}:
        sessions = []
        for event in sorted((e for e in kept if (e[1], e[4]) == key), key=lambda e: (e[3], e[0])):
            if not sessions or event[3] - sessions[-1][-1][3] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            page = next((e[5] for e in session if e[5]), None)
            row = pages[key[0], page and page.split("#")[0].split("?")[0]]
            bought = [e[7] or 0 for e in session if e[2] == "purchase"]
            for i, more in enumerate((1, len(session) == 1, sum(e[6] or 0 for e in session) / 1000, len(bought), sum(bought))):
                row[i] += more
    assert found(behaviour.landing_page_report(spark, folder)) == sorted(((*k, *v) for k, v in pages.items()), key=repr)


def test_parameters(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    texts = ['{"a": 1, "a": 2.5, "b": "1"}', ' {"a": -1e2, "c": null, "d.e": [1], "": {"a": 9}} ', '{"a": true} x', "[1]", None, '{"\\u0061": 7']
    rows = [(i, 1, "n", at + i * DAY, at, None, None, None, None, None, text) for i, text in enumerate(texts)]
    rows.append((9, 1, None, at, at, None, None, None, None, None, '{"a": false}'))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/web_events.parquet")
    got = [(r.event_name, r.parameter, r.value_type, r.events, r.share, r.min_value, r.max_value) for r in behaviour.event_parameter_profile(spark, str(tmp_path)).collect()]
    each = 1 / 6
    assert sorted(got, key=repr) == sorted([
        ("n", "a", "number", 2, 2 / 6, -100.0, 2.5), ("n", "b", "string", 1, each, None, None), ("n", "c", "null", 1, each, None, None),
        ("n", "d.e", "array", 1, each, None, None), ("n", "", "object", 1, each, None, None), (None, "a", "boolean", 1, 1.0, None, None)], key=repr)
