"""Star builders on small hand-made inputs: matching, ties, repeats, failures."""

from decimal import Decimal

import pytest

from melodex.plans import star
from melodex.schemas import STAGING_EVENTS, STAGING_SONGS

H = 3_600_000
BASE = 1_745_000_000_000 - (1_745_000_000_000 % H)  # an exact hour in April 2025


def ev(**kw):
    row = {f.name: None for f in STAGING_EVENTS.fields}
    row.update(page="NextSong", auth="Logged In")
    row.update(kw)
    return tuple(row[f.name] for f in STAGING_EVENTS.fields)


def so(**kw):
    row = {f.name: None for f in STAGING_SONGS.fields}
    row.update(kw)
    return tuple(row[f.name] for f in STAGING_SONGS.fields)


D1 = Decimal("200.00001")
D2 = Decimal("180.50000")


@pytest.fixture
def songs(spark):
    rows = [
        so(num_songs=1, artist_id="AR1", artist_name="Ann", song_id="SO1", title="One", duration=D1, year=2000,
           artist_location="Here"),
        # a newer record of SO1 with a changed title; the old record still matches plays
        so(num_songs=2, artist_id="AR1", artist_name="Ann", song_id="SO1", title="One (Remaster)", duration=D1,
           year=2001, artist_location="There"),
        # two differing records tied at the top version of SO2
        so(num_songs=3, artist_id="AR2", artist_name="Bo", song_id="SO2", title="Two", duration=D2, year=1990),
        so(num_songs=3, artist_id="AR2", artist_name="Bo", song_id="SO2", title="Two", duration=D2, year=1991),
        # exact repeat
        so(num_songs=3, artist_id="AR2", artist_name="Bo", song_id="SO2", title="Two", duration=D2, year=1991),
        # a twin record: same artist, title and duration under another song id
        so(num_songs=1, artist_id="AR2", artist_name="Bo", song_id="SX2", title="Two", duration=D2, year=1990),
        # NULL version never reaches a dimension, but still matches plays
        so(num_songs=None, artist_id="AR3", artist_name="Cy", song_id="SO3", title="Three", duration=D1),
        so(num_songs=1, artist_id=None, artist_name="Dee", song_id="SO4", title="Four", duration=D1),
    ]
    return spark.createDataFrame(rows, STAGING_SONGS)


@pytest.fixture
def events(spark):
    rows = [
        ev(artist="Ann", song="One", length=D1, ts=BASE + 5, user_id=7, session_id=1, level="free",
           first_name="Al", last_name="X", gender="M", location="L", user_agent="UA"),
        # a replay in the same hour collapses into the same fact row
        ev(artist="Ann", song="One", length=D1, ts=BASE + 60_000, user_id=7, session_id=1, level="free",
           first_name="Al", last_name="X", gender="M", location="L", user_agent="UA"),
        # matches SO2 and its twin SX2
        ev(artist="Bo", song="Two", length=D2, ts=BASE + H, user_id=7, session_id=1, level="paid",
           first_name="Al", last_name="X", gender="M", location="L", user_agent="UA"),
        # the same latest ts with a flipped level: both user rows survive
        ev(artist="Bo", song="Two", length=D2, ts=BASE + H, user_id=7, session_id=1, level="free",
           first_name="Al", last_name="X", gender="M", location="L", user_agent="UA"),
        ev(artist="Cy", song="Three", length=D1, ts=BASE + 2 * H, user_id=8, session_id=2, level="free"),
        # near misses: trailing blank, other case, length off by 0.00001
        ev(artist="Ann ", song="One", length=D1, ts=BASE, user_id=8, session_id=2),
        ev(artist="ann", song="One", length=D1, ts=BASE, user_id=8, session_id=2),
        ev(artist="Ann", song="One", length=Decimal("200.00002"), ts=BASE, user_id=8, session_id=2),
        # anonymous play: no fact row, but its hour enters time
        ev(artist="Ann", song="One", length=D1, ts=BASE + 3 * H, user_id=None, session_id=3),
        # other pages never count
        ev(page="Home", ts=BASE + 9 * H, user_id=7, level="paid", first_name="Late"),
        ev(artist="Ann", song="One", length=D1, ts=None, user_id=9, session_id=4),
    ]
    return spark.createDataFrame(rows, STAGING_EVENTS)


def test_songplays_match_fan_out_and_collapse(events, songs):
    facts = star.build_songplays(events, songs).collect()
    tuples = sorted((r.songplay_id, r.user_id, r.level, r.song_id, r.session_id) for r in facts)
    assert tuples == [
        (0, 7, "free", "SO1", 1),
        (1, 7, "free", "SO2", 1),
        (2, 7, "free", "SX2", 1),
        (3, 7, "paid", "SO2", 1),
        (4, 7, "paid", "SX2", 1),
        (5, 8, "free", "SO3", 2),
    ]


def test_songplays_shifted_start_times(events, songs):
    floor = {r.songplay_id: r.start_time for r in star.build_songplays(events, songs).collect()}
    shifted = {r.songplay_id: r.start_time for r in star.build_songplays(events, songs, "shifted").collect()}
    assert floor[0].month == 4 and shifted[0].month == 5
    assert shifted[0].day == floor[0].day + 1 and shifted[0].hour == floor[0].hour


def test_users_keep_ties_at_latest_play(events):
    users = sorted(map(tuple, star.build_users(events).collect()))
    assert users == [(7, "Al", "X", "M", "free"), (7, "Al", "X", "M", "paid"), (8, None, None, None, "free")]


def test_songs_and_artists_from_latest_versions(songs):
    got = sorted(map(tuple, star.build_songs(songs).collect()))
    assert got == [
        ("SO1", "One (Remaster)", "AR1", 2001, D1),
        ("SO2", "Two", "AR2", 1990, D2),
        ("SO2", "Two", "AR2", 1991, D2),
        ("SX2", "Two", "AR2", 1990, D2),
    ]
    artists = sorted(map(tuple, star.build_artists(songs).collect()), key=str)
    assert [a[0] for a in artists] == ["AR1", "AR2"]
    assert artists[0][2] == "There"


def test_time_rows_include_unmatched_and_anonymous_hours(events):
    hours = sorted(r.start_time for r in star.build_time(events).collect())
    assert len(hours) == 4


def test_null_session_on_a_matched_play_fails_without_writing(spark, songs, tmp_path):
    rows = [ev(artist="Ann", song="One", length=D1, ts=BASE, user_id=1, session_id=None)]
    events = spark.createDataFrame(rows, STAGING_EVENTS)
    with pytest.raises(Exception, match="NULL in required column songplays.session_id"):
        star.build_songplays(events, songs).write.parquet(str(tmp_path / "facts"))
    assert not list(tmp_path.glob("facts/*.parquet"))


def test_unmatched_play_without_session_does_not_fail(spark, songs):
    from melodex.plans import analytics

    rows = [
        ev(artist="Ann", song="One", length=D1, ts=BASE, user_id=1, session_id=5),
        ev(artist="Nobody", song="Nothing", length=D1, ts=BASE + 40 * 24 * H, user_id=1, session_id=None),
    ]
    events = spark.createDataFrame(rows, STAGING_EVENTS)
    facts = star.songplay_tuples(events, songs)
    got = analytics.hourly_activity(facts, star.build_time(events), 2025, 4).collect()
    assert [r.count_tm for r in got] == [1]
    assert facts.select("start_time").distinct().count() == 1


def test_null_session_guard_survives_column_pruning(spark, songs):
    rows = [ev(artist="Ann", song="One", length=D1, ts=BASE, user_id=1, session_id=None)]
    events = spark.createDataFrame(rows, STAGING_EVENTS)
    with pytest.raises(Exception, match="NULL in required column songplays.session_id"):
        star.songplay_tuples(events, songs).select("start_time").distinct().collect()


def test_flat_plays_equal_plays_joined_to_their_dimensions(events, songs):
    tuples = star.songplay_tuples(events, songs, guard=False)
    dimensions = star.build_users(events), star.build_songs(songs), star.build_artists(songs), star.build_time(events)
    expected = star.flat_songplays(tuples, *dimensions).collect()
    got = star.build_flat_songplays(events, songs).collect()
    assert len(got) == tuples.count()
    assert sorted(map(str, got)) == sorted(map(str, expected))
