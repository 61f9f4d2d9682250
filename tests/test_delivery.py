"""Deliveries to a filled warehouse, and merged data files. All rows are made up for the tests."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from melodex import jobs
from melodex.plans import delivery, pipeline, star
from melodex.plans.warehouse import Warehouse
from melodex.schemas import FACT_TUPLE, STAGING_EVENTS, STAGING_SONGS

HOUR = 3_600_000
TABLES = pipeline.STAGING_ORDER + pipeline.STAR_ORDER
EVENT_PATHS = [f"$.{c}" for c in STAGING_EVENTS.fieldNames()]
SONG_PATHS = [f"$.{c}" for c in STAGING_SONGS.fieldNames()]


def play(user, hour, song, **more):
    return {"page": "NextSong", "user_id": user, "ts": hour * HOUR + 1, "session_id": 1, "artist": "A", "song": song, "length": 10.5, "level": "free", **more}


def song(song_id, artist_id, version, title):
    return {"num_songs": version, "artist_id": artist_id, "artist_name": "A", "song_id": song_id, "title": title, "duration": 10.5}


EARLIER_EVENTS = [play(1, 1, "one"), play(1, 2, "two"), play(2, 2, "one"), play(2, 2, "one"), {"page": "Home"}]
EARLIER_SONGS = [song("s1", "a1", 1, "one"), song("s3", "a3", 1, "three"), song("s4", "a1", 1, "four")]
# A newer and an older play of known users, a new user, a repeated play, a song for an earlier play, and a song that changes its artist.
EVENTS = [play(1, 3, "one", level="paid"), play(2, 0, "three", level="paid"), play(3, 3, "two"), play(1, 1, "one"), {"page": "Help", "user_id": 9}]
SONGS = [song("s2", "a2", 1, "two"), song("s3", "a1", 2, "three"), song("s1", "a1", 1, "one")]


def typed(spark, rows, schema):
    exact = [tuple(Decimal(str(r[c])) if isinstance(r.get(c), float) else r.get(c) for c in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(exact, schema)


def documents(spark, rows, text, name):
    return spark.createDataFrame([("made-up.json", i, json.dumps(r)) for i, r in enumerate(rows)], f"{name} string, line_no int, {text} string")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def filled(spark):
    wh = Warehouse.fresh(spark, "delivery", buckets=2)
    events, songs = typed(spark, EARLIER_EVENTS, STAGING_EVENTS), typed(spark, EARLIER_SONGS, STAGING_SONGS)
    wh.append(events, "staging_events")
    wh.append(songs, "staging_songs")
    pipeline.populate_star(wh, events, songs)
    return wh


def deliver(wh, events=EVENTS, songs=SONGS, name="it's new"):
    lines, files = documents(wh.spark, events, "line", "file"), documents(wh.spark, songs, "body", "path")
    return {r.table_name: r[1:] for r in delivery.add_delivery(wh, name, lines, files, EVENT_PATHS, SONG_PATHS).collect()}


def check_delivered(wh, before, report):
    """All tables equal a build over all rows, earlier facts keep their ids, and the report counts the differences."""
    events = typed(wh.spark, EARLIER_EVENTS + EVENTS, STAGING_EVENTS)
    songs = typed(wh.spark, EARLIER_SONGS + SONGS, STAGING_SONGS)
    now = {t: rows(wh.read(t)) for t in TABLES}
    assert now["staging_events"] == rows(events) and now["staging_songs"] == rows(songs)
    assert rows(wh.read("songplays").select(*FACT_TUPLE)) == rows(star.songplay_tuples(events, songs))
    assert now["users"] == rows(star.build_users(events))
    assert now["songs"] == rows(star.build_songs(songs))
    assert now["artists"] == rows(star.build_artists(songs))
    assert now["time"] == rows(star.build_time(events))
    assert before["songplays"] <= now["songplays"]
    assert sorted(r[0] for r in now["songplays"]) == list(range(now["songplays"].total()))
    assert report == {t: ((now[t] - before[t]).total(), (before[t] - now[t]).total(), now[t].total()) for t in TABLES}


def test_delivery_equals_a_build_over_all_rows_and_loads_once(spark, filled):
    before = {t: rows(filled.read(t)) for t in TABLES}
    report = deliver(filled)
    assert report["songplays"][0] and report["users"][1] and report["artists"][1]
    check_delivered(filled, before, report)
    assert deliver(filled) == report
    filled.compact("staging_events")
    assert deliver(filled, [], [], "nothing") == {t: (0, 0, n) for t, (_, _, n) in report.items()}
    assert deliver(filled) == report


def test_staged_song_records_are_not_matched_to_earlier_plays_again(spark, filled, monkeypatch):
    matched = []
    tuples = star.songplay_tuples

    def noting(events, songs, *args):
        matched.append((events.count(), songs.count()))
        return tuples(events, songs, *args)

    before = {t: rows(filled.read(t)) for t in TABLES}
    monkeypatch.setattr(star, "songplay_tuples", noting)
    report = deliver(filled)
    # Of all plays, an earlier and a delivered one of "two" and the delivered one of "three" match a new record.
    assert matched[1] == (3, 2)
    check_delivered(filled, before, report)


@pytest.mark.parametrize(
    "stop_at",
    [
        "`staging_events` SET TBLPROPERTIES ('last_append' = 'finished",
        "`songplays` SET TBLPROPERTIES ('last_append' = 'started",
        "`songplays` SET TBLPROPERTIES ('last_append' = 'finished",
        "`users_next` RENAME TO",
        "`staging_songs` SET TBLPROPERTIES ('last_append' = 'finished",
    ],
)
def test_stopped_delivery_is_started_again(spark, filled, stop_at, monkeypatch):
    before = {t: rows(filled.read(t)) for t in TABLES}
    sql = SparkSession.sql

    def stopping(self, text, *args, **more):
        if stop_at in text:
            raise KeyboardInterrupt
        return sql(self, text, *args, **more)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "sql", stopping)
        deliver(filled)
    check_delivered(filled, before, deliver(filled))


@pytest.mark.parametrize("bad", [{"ts": "soon"}, play(5, 5, "one", session_id=None)])
def test_bad_delivery_changes_nothing(spark, filled, bad):
    before = {t: rows(filled.read(t)) for t in TABLES}
    with pytest.raises(Exception, match="bad input document|NULL in required column"):
        deliver(filled, [*EVENTS, bad])
    assert {t: rows(filled.read(t)) for t in TABLES} == before


def data_files(wh, table):
    return wh.spark.table(wh.name(table)).select("_metadata.file_name", "ts").collect()


def test_merged_files_depend_on_the_data_and_stay_sorted(spark):
    counts = []
    for days in (3, 9):
        wh = Warehouse.fresh(spark, "compact", buckets=2)
        events = typed(spark, [play(i % 5, i % days * 24, "x") for i in range(90)] + [{"page": "Home"}] * 2, STAGING_EVENTS)
        pipeline.append_events_by_day(wh, events)
        many = len({r.file_name for r in data_files(wh, "staging_events")})
        wh.compact("staging_events")
        assert rows(wh.read("staging_events")) == rows(events)
        by_file = {}
        for r in data_files(wh, "staging_events"):
            by_file.setdefault(r.file_name, []).append(r.ts)
        assert all([t for t in ts if t is not None] == sorted(t for t in ts if t is not None) for ts in by_file.values())
        assert len(by_file) < many
        counts.append(len(by_file))
    assert counts[0] == counts[1]


def test_daily_loads_write_no_more_files_for_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    events = typed(spark, [play(i % 100, i % 2 * 24, "x") for i in range(400)], STAGING_EVENTS)
    events.write.parquet(f"{tmp_path}/play_log.parquet")
    compact, unmerged = Warehouse.compact, []

    def counting(self, table):
        unmerged.append(len({r.file_name for r in data_files(self, table)}))
        compact(self, table)

    monkeypatch.setattr(Warehouse, "compact", counting)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert rows(jobs.compact_staging_events(spark, str(tmp_path))) == rows(events)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Two days, each in 8 buckets; a bucket may be split among the 8 tasks of a load.
    assert max(unmerged) <= 2 * (8 + 8)


@pytest.mark.parametrize("stop_at", ["SET TBLPROPERTIES ('complete'", "DROP TABLE IF EXISTS", "RENAME TO"])
def test_table_stays_whole_if_merging_stops(spark, filled, stop_at, monkeypatch):
    before = rows(filled.read("staging_events"))
    sql = SparkSession.sql

    def stopping(self, text, *args, **more):
        if stop_at in text:
            raise KeyboardInterrupt
        return sql(self, text, *args, **more)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "sql", stopping)
        filled.compact("staging_events")
    assert rows(filled.read("staging_events")) == before
    # Rows appended after the stop stay too.
    filled.append(typed(spark, EVENTS, STAGING_EVENTS), "staging_events")
    filled.compact("staging_events")
    assert rows(filled.read("staging_events")) == before + rows(typed(spark, EVENTS, STAGING_EVENTS))
