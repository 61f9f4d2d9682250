"""Approximate answers against exact ones, the sample's properties, graph and model checks."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from melodex import jobs
from melodex.functions.timeparts import epoch_day
from melodex.plans import analytics, graph, ml, star
from melodex.session import unique_name


@pytest.fixture(scope="module")
def data(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/play_log.parquet")
    so = spark.read.parquet(f"{sf001}/song_records.parquet")
    return ev, so, star.songplay_tuples(ev, so)


def test_approx_listeners_within_five_percent(data):
    _, _, facts = data
    approx = {r.artist_id: r.listeners for r in analytics.approx_listeners_per_artist(facts).collect()}
    exact = {r.artist_id: r.listeners for r in analytics.artist_listener_counts(facts).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_approx_daily_users_within_two_percent(data):
    ev, _, _ = data
    approx = {r.day: r.users for r in analytics.approx_daily_active_users(ev).collect()}
    rows = ev.where("user_id is not null and ts is not null")
    exact = {r.day: r.n for r in rows.groupBy(epoch_day("ts").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def exact_percentile(values, p):
    values = sorted(values)
    k = math.ceil(p / 100 * len(values))
    return float(values[max(k, 1) - 1])


def test_percentiles_within_one_percent(data):
    ev, _, _ = data
    got = {r.level: (r.p50, r.p95) for r in analytics.approx_play_length_percentiles(ev).collect()}
    groups = defaultdict(list)
    for r in ev.where("page = 'NextSong' and length is not null").select("level", "length").collect():
        groups[r.level].append(r.length)
    assert got.keys() == groups.keys()
    for level, vals in groups.items():
        for est, p in zip(got[level], (50, 95)):
            ex = exact_percentile(vals, p)
            assert abs(est - ex) <= 0.01 * abs(ex)


def test_heavy_hitters(data):
    _, _, facts = data
    got = {r.song_id: r.share for r in analytics.heavy_hitter_songs(facts).collect()}
    total = facts.count()
    exact = {r.song_id: r["count"] / total for r in facts.groupBy("song_id").count().collect()}
    assert {s for s, v in exact.items() if v >= 0.011} <= set(got)
    assert all(exact[s] >= 0.009 and abs(got[s] - exact[s]) <= 0.1 * exact[s] for s in got)


def test_sample_is_a_reproducible_subset(data):
    ev, _, _ = data
    plays = ev.where("page = 'NextSong'")
    n = plays.count()
    a = analytics.sample_plays(ev).collect()
    split = ev.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
    ev.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    b = analytics.sample_plays(ev).collect()
    ev.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(a) - 0.01 * n) <= 4 * sd
    source = defaultdict(int)
    for r in plays.collect():
        source[repr(r)] += 1
    for key, k in __import__("collections").Counter(map(repr, a)).items():
        assert source[key] >= k


def test_graph_matches_brute_force(spark, sf0001):
    ev = spark.read.parquet(f"{sf0001}/play_log.parquet")
    so = spark.read.parquet(f"{sf0001}/song_records.parquet")
    facts = star.songplay_tuples(ev, so)
    members = defaultdict(set)
    for r in facts.select("session_id", "artist_id").distinct().collect():
        members[r.session_id].add(r.artist_id)
    arts = sorted({a for s in members.values() for a in s})
    idx = {a: i for i, a in enumerate(arts)}
    n = len(arts)
    w = np.zeros((n, n))
    for s in members.values():
        for a in s:
            for b in s:
                if a != b:
                    w[idx[a], idx[b]] += 1
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in zip(*np.nonzero(w)):
        a, b = find(i), find(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {r.artist_id: r.component for r in graph.artist_components(facts).collect()}
    assert comp == {a: arts[find(idx[a])] for a in arts}
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        r = 0.15 / n + 0.85 * (w.T @ x + r[out == 0].sum() / n)
    got = {row.artist_id: row.score for row in graph.artist_rank(facts).collect()}
    assert all(abs(got[a] - r[idx[a]]) <= 1e-3 * r[idx[a]] for a in arts)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def upgrade_log(spark, users, eager, upgrades):
    """Invented users over 60 days: 20 days of plays, eager ones with views of the upgrade page, then upgrades on day 45."""
    day, rows = 86_400_000, []
    for u in range(users):
        start = 1_740_000_000_000 + u * 1000
        for i in range(20):
            page = "Upgrade" if eager(u) and i % 3 == 0 else "NextSong"
            rows.append((u, start + i * day, "free", page, i, 1_700_000_000_000))
        rows.append((u, start + 45 * day, "paid" if upgrades(u) else "free", "NextSong", 50, 1_700_000_000_000))
        rows.append((u, start + 60 * day - u * 1000, "paid" if upgrades(u) else "free", "Upgrade", 60, 1_700_000_000_000))
    return spark.createDataFrame(rows, "user_id int, ts long, level string, page string, session_id int, registration long")


def test_upgrade_model_learns_a_planted_signal(spark):
    events = upgrade_log(spark, 120, lambda u: u % 2 == 0, lambda u: u % 2 == 0)
    assert ml.held_out_auc(events) > 0.9
    scored = ml.predict_paid_upgrade(events).collect()
    assert {r.user_id for r in scored} == {u for u in range(120) if u % 2 == 1}
    assert all(0.0 <= r.upgrade_probability <= 1.0 for r in scored)


def test_upgrade_model_finds_nothing_where_nothing_is(spark):
    rng = np.random.default_rng(3)
    eager, upgrades = rng.random(500) < 0.5, rng.random(500) < 0.5
    events = upgrade_log(spark, 500, lambda u: eager[u], lambda u: upgrades[u])
    assert 0.35 < ml.held_out_auc(events) < 0.65
    # What happens after the cutoff changes no feature.
    cutoff = ml.newest_event(events) - 30 * 86_400_000
    earlier = events.where(F.col("ts") <= cutoff)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(ml.free_listener_features(events, cutoff)) == rows(ml.free_listener_features(earlier, cutoff))


def test_taste_clusters_separate_disjoint_listeners(spark):
    # Invented fact rows: two groups of users that never share an artist.
    rows = []
    for u in range(40):
        group = u % 2
        for a in range(6):
            for k in range(3 + (u + a) % 3):
                rows.append((u, f"AR{group}{a}", k))
    facts = spark.createDataFrame(rows, "user_id int, artist_id string, k int")
    got = {r.user_id: r.cluster for r in ml.user_taste_clusters(facts, clusters=2).collect()}
    assert len(got) == 40
    assert len({got[u] for u in range(0, 40, 2)}) == 1 and len({got[u] for u in range(1, 40, 2)}) == 1
    assert got[0] != got[1]


def test_recommendations_equal_brute_force(spark):
    # Invented plays and clusters; the brute force ranks every song per cluster.
    rng = np.random.default_rng(4)
    rows, clusters = [], []
    for u in range(30):
        clusters.append((u, u % 3))
        for _ in range(int(rng.integers(1, 25))):
            rows.append((u, f"S{int(rng.integers(0, 40)):02d}"))
    facts = spark.createDataFrame(rows, "user_id int, song_id string")
    groups = spark.createDataFrame(clusters, "user_id int, cluster int")
    got = defaultdict(list)
    for r in ml.recommend_songs(facts, groups, k=10).collect():
        got[r.user_id].append((r.rec_rank, r.song_id, r.score))
    cluster_of = dict(clusters)
    score = defaultdict(lambda: defaultdict(int))
    played = defaultdict(set)
    for u, s in rows:
        score[cluster_of[u]][s] += 1
        played[u].add(s)
    for u, c in clusters:
        ranking = sorted(score[c].items(), key=lambda kv: (-kv[1], kv[0]))
        expected = [(i + 1, s, n) for i, (s, n) in enumerate([kv for kv in ranking if kv[0] not in played[u]][:10])]
        assert sorted(got.get(u, [])) == expected


def test_listener_estimates_shuffle_only_what_they_use(spark, sf0001):
    plan = jobs.approx_listeners_per_artist(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "user_agent" not in plan and "HyperLogLogPlusPlus" not in plan


def test_taste_clusters_read_song_plays_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def artist(i):
        read.add(1)
        return f"A{i % 5}"

    plays = spark.range(60).select((F.col("id") % 12).cast("int").alias("user_id"), artist("id").alias("artist_id"))
    assert ml.user_taste_clusters(plays, clusters=2).count() == 12
    assert read.value == 60


def test_dealt_rows_stay_where_they_are(spark):
    table = unique_name("dealt")
    dealt = graph._dealt(spark.range(50).select((F.col("id") % 7).alias("k")), table, "k")
    grouped = dealt.groupBy("k").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["count"] for r in grouped.collect()) == [7] * 6 + [8]
    spark.sql(f"DROP TABLE {table}")
