"""Star-schema builders: the songplays fact table and the four dimensions.

Inputs are the two staging tables (typed activity rows and typed song
records). Rules:

* plays are activity rows whose page is ``NextSong``;
* a play matches a song record by artist name, title and exact duration;
* a user's attributes come from their latest play, a song's from its
  largest ``num_songs`` record; rows tied at the latest version all stay;
* every builder returns distinct rows, with NULLs comparing equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions.timeparts import calendar_parts, start_time
from melodex.operators.relational import (
    assign_surrogate_key,
    filter_not_null,
    latest_per_key,
)
from melodex.schemas import FACT_TUPLE, FLAT_SONGPLAYS, SONGPLAYS_SPEC

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame) -> DataFrame:
    """Activity rows that are song plays."""
    return events.where(F.col("page") == PLAY_PAGE)


def matchable_plays(events: DataFrame) -> DataFrame:
    """Plays that can enter the fact table: non-NULL ``ts`` and ``user_id``."""
    return filter_not_null(filter_plays(events), ["ts", "user_id"])


def matchable_songs(songs: DataFrame) -> DataFrame:
    """Song records with a song and an artist id (any version, old ones too)."""
    return filter_not_null(songs, ["song_id", "artist_id"])


def match_plays_to_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join of plays to song records on artist name, title and exact duration.

    Every (play, song record) pair is kept: unmatched plays vanish and a play
    matching several records fans out. Spark broadcasts the song side when
    its measured bytes are few; otherwise both sides shuffle on the three keys
    and adaptive execution splits hot keys.
    """
    cond = [
        plays["artist"] == songs["artist_name"],
        plays["song"] == songs["title"],
        plays["length"] == songs["duration"],
    ]
    return plays.join(songs, cond, "inner")


def matched_tuples(
    events: DataFrame, songs: DataFrame, hour_mode: str = "floor", guard: bool = True, extra: Sequence[str] = ()
) -> DataFrame:
    """Fact tuples of plays matched to songs, repeats included.

    For results that repeats cannot change: only the columns that these use
    are then read and shuffled. ``extra`` names columns of ``songs`` to keep.
    With ``guard`` a matched play with a NULL ``session_id`` makes evaluation
    fail, since ``session_id`` is a required fact column.
    """
    plays = matchable_plays(events).select(
        "artist", "song", "length", start_time(F.col("ts"), hour_mode).alias("start_time"),
        "user_id", "level", "session_id", "location", "user_agent",
    )
    # Only the columns the fact keeps; repeats of a record cannot add tuples.
    records = matchable_songs(songs).select("artist_name", "title", "duration", "song_id", "artist_id", *extra)
    tuples = match_plays_to_songs(plays, records.distinct()).select(*FACT_TUPLE, *extra)
    return _guard_session(tuples) if guard else tuples


def songplay_tuples(
    events: DataFrame, songs: DataFrame, hour_mode: str = "floor", guard: bool = True
) -> DataFrame:
    """Distinct fact tuples (without ids) of plays matched to songs; see ``matched_tuples``."""
    return matched_tuples(events, songs, hour_mode, guard).distinct()


def _guard_session(tuples: DataFrame) -> DataFrame:
    """Make every fact column fail on a matched play without a session.

    Guarding all eight columns keeps the check alive whichever columns a
    later query keeps, and the condition names ``song_id`` (from the song
    side, never NULL after matching) so it cannot be pushed below the join
    onto plays that matched nothing.
    """
    bad = F.col("session_id").isNull() & F.col("song_id").isNotNull()
    msg = F.lit("NULL in required column songplays.session_id")
    guarded = [F.when(bad, F.raise_error(msg)).otherwise(F.col(c)).alias(c) for c in FACT_TUPLE]
    return tuples.select(*guarded, *[c for c in tuples.columns if c not in FACT_TUPLE])


def build_songplays(
    events: DataFrame, songs: DataFrame, hour_mode: str = "floor", start_id: int = 0, guard: bool = True
) -> DataFrame:
    """The songplays fact table with dense ids in the order of the eight fact columns."""
    tuples = matched_tuples(events, songs, hour_mode, guard)
    facts = assign_surrogate_key(tuples, "songplay_id", list(FACT_TUPLE), start_id, distinct=True)
    return facts.select(*SONGPLAYS_SPEC.columns)


def build_users(events: DataFrame) -> DataFrame:
    """Users dimension: attributes at each user's latest play, ties kept."""
    plays = filter_not_null(filter_plays(events), ["user_id", "ts"]).select(
        "user_id", "ts", "first_name", "last_name", "gender", "level"
    )
    latest = latest_per_key(plays, ["user_id"], "ts")
    return latest.select("user_id", "first_name", "last_name", "gender", "level").distinct()


def latest_song_records(songs: DataFrame) -> DataFrame:
    """Song records at their song's largest ``num_songs``, ties and repeats kept."""
    complete = filter_not_null(songs, ["song_id", "artist_id", "num_songs"])
    return latest_per_key(complete, ["song_id"], "num_songs")


def build_songs(songs: DataFrame) -> DataFrame:
    """Songs dimension from the newest record of each song."""
    latest = latest_song_records(songs.select("song_id", "title", "artist_id", "year", "duration", "num_songs"))
    return latest.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    """Artists dimension from the newest record of each song; an artist may repeat."""
    latest = latest_song_records(
        songs.select(
            "song_id", "num_songs", "artist_id", "artist_name", "artist_location", "artist_latitude",
            "artist_longitude",
        )
    )
    return latest.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_rows(hours: DataFrame) -> DataFrame:
    """Calendar attributes of a DataFrame of distinct ``start_time`` values."""
    return hours.select("start_time", *calendar_parts(F.col("start_time")))


def build_time(events: DataFrame, hour_mode: str = "floor") -> DataFrame:
    """Time dimension: each distinct play hour, with its calendar parts.

    Anonymous and unmatched plays count; hours are deduplicated before the
    parts are derived, so each part is computed once per hour.
    """
    plays = filter_not_null(filter_plays(events), ["ts"])
    hours = plays.select(start_time(F.col("ts"), hour_mode).alias("start_time")).distinct()
    return time_rows(hours)


def _first_per_key(dimension: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the first in ascending order of all columns, NULLs last."""
    order = [part for c in dimension.columns for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    first = dimension.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*order)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in dimension.columns])


def _with_catalogue(rows: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the attributes of the songs and artists dimensions to ``rows`` with a song_id and an artist_id."""
    titles = _first_per_key(songs, "song_id").drop("artist_id").withColumnRenamed("year", "song_year")
    names = _first_per_key(artists, "artist_id").withColumnsRenamed({"name": "artist_name", "location": "artist_location"})
    return rows.join(titles, "song_id", "left").join(names, "artist_id", "left")


def _with_listeners(rows: DataFrame, users: DataFrame, time: DataFrame) -> DataFrame:
    """Add the attributes of the users and time dimensions. Hours are few (8,784 a year), so each task gets them all."""
    people = _first_per_key(users, "user_id").withColumnRenamed("level", "current_level")
    hours = F.broadcast(_first_per_key(time, "start_time"))
    return rows.join(people, "user_id", "left").join(hours, "start_time", "left")


def flat_songplays(tuples: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame) -> DataFrame:
    """Song plays with the attributes of all four dimensions, one row per play.

    A play without a row in a dimension stays, with NULLs there. Where a key
    has several rows in a dimension, the first of them in ascending column
    order supplies all its attributes, so no play is repeated.
    """
    plays = _with_catalogue(tuples.select(*FACT_TUPLE), songs, artists)
    return _with_listeners(plays, users, time).select(*FLAT_SONGPLAYS.fieldNames())


def build_flat_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """``flat_songplays`` of the distinct plays in ``events``; a play without a session stays.

    Song records get the attributes of their song and artist before plays
    are matched to them, so the far more numerous plays are not shuffled for
    these. Equal plays have the same user and are dropped where the users'
    attributes are added.
    """
    keys = matchable_songs(songs).select("song_id", "artist_id").distinct()
    catalogue = _with_catalogue(keys, build_songs(songs), build_artists(songs))
    attributes = F.struct(*[c for c in catalogue.columns if c not in keys.columns]).alias("attributes")
    records = songs.join(catalogue.select(*keys.columns, attributes), keys.columns)
    plays = matched_tuples(events, records, guard=False, extra=["attributes"])
    plays = _with_listeners(plays.select(*FACT_TUPLE, "attributes.*"), build_users(events), build_time(events))
    return plays.select(*FLAT_SONGPLAYS.fieldNames()).distinct()
