"""Forecasts, and the fate of log lines. All rows are made up for the tests."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from melodex.plans import planning, quality
from melodex.schemas import STAGING_EVENTS, STAGING_SONGS

HOUR = 3_600_000
WEEK = 168 * HOUR
FIRST = 2000 * WEEK + 5 * HOUR


def plays(spark, per_hour):
    """``per_hour(hour of the week, weeks before the forecast)`` plays in every hour of the last twelve weeks and the one to forecast."""
    rows = spark.range(13 * 168).selectExpr("id % 168 as hour", "id div 168 as week")
    ts = F.lit(FIRST) + F.col("hour") * HOUR - F.col("week") * WEEK + F.col("play") % HOUR
    counted = rows.withColumn("play", F.explode(F.sequence(F.lit(0), per_hour(F.col("hour"), F.col("week")))))
    return counted.select(F.lit("NextSong").alias("page"), ts.alias("ts"))


def forecast(events):
    return [(r.plays, r.forecast) for r in planning.forecast_hourly_plays(events, FIRST).orderBy("start_time").collect()]


def test_forecast_follows_growth_and_averages_noise(spark):
    # Steep growth: only the last week helps. Noise around a weekly pattern: more weeks do.
    growing = forecast(plays(spark, lambda hour, week: (40 - 3 * week + hour % 3).cast("int")))
    assert all(expected == actual - 3 for actual, expected in growing)
    noisy = plays(spark, lambda hour, week: (hour % 24 + F.pmod(F.hash("hour", "week"), F.lit(9))).cast("int"))
    found = forecast(noisy)
    week_before = [n for n, _ in forecast(noisy.withColumn("ts", F.col("ts") + WEEK))]
    assert len(found) == 168
    assert sum((f - n) ** 2 for n, f in found) < 0.8 * sum((b - n) ** 2 for (n, _), b in zip(found, week_before))
    earlier = forecast(noisy.where(F.col("ts") < FIRST))
    assert [f for _, f in earlier] == [f for _, f in found] and {n for n, _ in earlier} == {0}


def test_forecast_without_plays(spark):
    assert forecast(plays(spark, lambda hour, week: F.lit(1)).limit(0)) == [(0, 0.0)] * 168


def test_every_line_has_one_fate(spark):
    def line(**more):
        return json.dumps({"page": "NextSong", "user_id": 1, "ts": HOUR, "artist": "A", "song": "one", "length": 1.5, **more})

    fates = [
        ("a", "", "blank"), ("a", " \t", "blank"), ("a", "{", "rejected"), ("a", line(ts="soon"), "rejected"),
        ("a", line(page="Home"), "other_page"), ("a", line(page=None), "other_page"), ("a", line(ts=None), "no_time_or_user"),
        ("a", line(user_id=""), "no_time_or_user"), ("a", line(song="two"), "no_song"), ("a", line(length=None), "no_song"),
        # Two records match; repeats within the hour merge; a missing session is no fault here.
        ("a", line(), "songplay"), ("a", line(ts=HOUR + 5), "songplay"), ("a", line(session_id=3), "songplay"), ("b", line(), "songplay"),
    ]
    lines = spark.createDataFrame([(f, i, text) for i, (f, text, _) in enumerate(fates)], "file string, line_no int, line string")
    songs = [{"num_songs": n, "song_id": s, "artist_id": "x", "artist_name": "A", "title": "one", "duration": 1.5} for s, n in [("s", 1), ("s", 2), ("t", 1)]]
    files = spark.createDataFrame([(str(i), json.dumps(s)) for i, s in enumerate(songs)], "path string, body string")
    paths = [[f"$.{c}" for c in schema.fieldNames()] for schema in (STAGING_EVENTS, STAGING_SONGS)]
    found = {(r.file, r.fate): (r.lines, r.songplays) for r in quality.trace_log_lines(lines, files, *paths).collect()}
    facts = {("a", "songplay"): 4, ("b", "songplay"): 2}
    assert found == {key: (n, facts.get(key, 0)) for key, n in Counter((f, fate) for f, _, fate in fates).items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fates_add_up_to_the_lines_of_each_file(spark, scale):
    from melodex import jobs
    from tests.conftest import data_root

    traced = jobs.trace_log_lines(spark, f"{data_root()}/{scale}").groupBy("file").agg(F.sum("lines").alias("lines"))
    lines = spark.read.parquet(f"{data_root()}/{scale}/log_lines.parquet").groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    assert sorted(map(tuple, traced.collect())) == sorted(map(tuple, lines.collect()))
