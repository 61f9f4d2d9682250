"""Concurrent plays and attribute histories against brute force. All plays are made up for the tests."""

import random
from decimal import Decimal

import pytest

from melodex.plans import star, timelines
from melodex.schemas import STAGING_EVENTS

HOUR = 3_600_000


def events(spark, rows):
    """Activity rows with the given columns; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in STAGING_EVENTS.fieldNames()) for r in rows], STAGING_EVENTS).repartition(3)


def play(ts, length, **more):
    return {"page": "NextSong", "ts": ts, "length": None if length is None else Decimal(length), **more}


def peaks(rows):
    """(hour, peak, first ms) by looking at every begin and every full hour."""
    plays = {(r.get("user_id"), r.get("session_id"), r.get("item_in_session"), r["ts"], r["length"]) for r in rows if r["ts"] is not None and r["length"]}
    spans = [(p[3], p[3] + p[4] * 1000) for p in plays if p[4] > 0]
    moments = {b for b, _ in spans} | {h for b, e in spans for h in range(b - b % HOUR + HOUR, int(e) + 1, HOUR) if h < e}
    best = {}
    for ms in sorted(moments):
        running = sum(b <= ms < e for b, e in spans)
        if running > best.get(ms // HOUR, (0,))[0]:
            best[ms // HOUR] = running, ms
    return sorted((hour, *found) for hour, found in best.items())


def found(df):
    from datetime import datetime

    return sorted((int((r.start_time - datetime(1970, 1, 1)).total_seconds()) // 3600, r.peak, r.peak_ts) for r in df.collect())


def test_plays_over_the_hour_and_touching_plays(spark):
    rows = [
        play(HOUR - 1000, "1"),  # ends with the hour
        play(HOUR, "9999.99999", user_id=1),  # runs into the third hour after it
        play(HOUR + 5000, "2.0005", user_id=2),
        play(HOUR + 7000, "1", user_id=3),  # begins within the last half millisecond
        play(HOUR + 8000, "1", user_id=4),  # begins as the one before ends
        play(-1, "0.00001"),
        play(5, "0"), play(None, "5"), play(7, None),
    ]
    got = found(timelines.peak_concurrent_plays(events(spark, rows + rows[:3])))
    assert got == [(-1, 1, -1), (0, 1, HOUR - 1000), (1, 3, HOUR + 7000), (2, 1, 2 * HOUR), (3, 1, 3 * HOUR)]
    assert got == peaks(rows)


def test_random_plays_equal_brute_force(spark):
    rnd = random.Random(1)
    rows = [play(rnd.randrange(0, 9 * HOUR, 500), str(rnd.choice([1, 200, 230.5, 9000])), user_id=rnd.randrange(9)) for _ in range(600)]
    assert found(timelines.peak_concurrent_plays(events(spark, rows))) == peaks(rows)
    assert timelines.peak_concurrent_plays(events(spark, [])).count() == 0


def histories(rows):
    users = {}
    for r in rows:
        users.setdefault(r["user_id"], {}).setdefault(r["ts"], set()).add((r.get("first_name"), r.get("level")))
    result = []
    for user, moments in users.items():
        runs = []
        for ts in sorted(moments):
            if len(moments[ts]) == 1:
                (state,) = moments[ts]
                if not runs or runs[-1][0] != state:
                    runs.append((state, ts))
        ends = [ts for _, ts in runs[1:]] + [None]
        result += [(user, *state, ts, end) for (state, ts), end in zip(runs, ends)]
    return sorted(result, key=str)


@pytest.mark.parametrize("spread", [40, 20 * 24 * HOUR])
def test_history_equals_brute_force(spark, spread):
    rnd = random.Random(2)
    names, levels = ["A", "B", None], ["free", "paid"]
    rows = [play(rnd.randrange(spread), "1", user_id=rnd.choice([1, 1, 1, 2, 3]), first_name=rnd.choice(names[: 1 + i % 3]), level=rnd.choice(levels)) for i in range(700)]
    history = timelines.users_history(events(spark, rows + rows[:50]))
    got = sorted(((r.user_id, r.first_name, r.level, r.valid_from, r.valid_to) for r in history.collect()), key=str)
    assert got == histories(rows)


def test_latest_state_agrees_with_the_users_dimension(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/play_log.parquet")
    users = {tuple(r) for r in star.build_users(log).collect()}
    tied = {u for u in {r[0] for r in users} if sum(r[0] == u for r in users) > 1}
    latest = {tuple(r)[:5] for r in timelines.users_history(log).where("valid_to is null").collect()}
    assert {r for r in latest if r[0] not in tied} == {r for r in users if r[0] not in tied}
