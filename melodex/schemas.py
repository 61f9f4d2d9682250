"""Declared table layouts of the warehouse.

Every staging column is nullable; star tables declare a key and a set of
required (NOT NULL) columns that the write path enforces, plus the storage
layout used when the table is written (hash buckets and sort keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEC = T.DecimalType(9, 5)

STAGING_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("item_in_session", T.IntegerType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("length", DEC),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.LongType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
    ]
)

STAGING_SONGS = T.StructType(
    [
        T.StructField("num_songs", T.LongType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", DEC),
        T.StructField("artist_longitude", DEC),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", DEC),
        T.StructField("year", T.IntegerType()),
    ]
)

SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

USERS_HISTORY = T.StructType(
    USERS.fields + [T.StructField("valid_from", T.LongType()), T.StructField("valid_to", T.LongType())]
)

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", DEC),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", DEC),
        T.StructField("longitude", DEC),
    ]
)

TIME = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

# Facts with the attributes of all dimensions beside them.
FLAT_SONGPLAYS = T.StructType(
    [f for f in SONGPLAYS.fields if f.name != "songplay_id"]
    + [f for f in TIME.fields if f.name != "start_time"]
    + [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("current_level", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("song_year", T.IntegerType()),
        T.StructField("duration", DEC),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("latitude", DEC),
        T.StructField("longitude", DEC),
    ]
)

QUARANTINE_EVENTS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

QUARANTINE_SONGS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """Columns, declared key, required columns and storage layout of a table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: str | None = None
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAGING_EVENTS_SPEC = TableSpec("staging_events", STAGING_EVENTS, bucket_by="user_id", sort_by="ts")
STAGING_SONGS_SPEC = TableSpec("staging_songs", STAGING_SONGS, bucket_by="artist_id", sort_by="song_id")
SONGPLAYS_SPEC = TableSpec(
    "songplays",
    SONGPLAYS,
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id", "session_id"),
    bucket_by="user_id",
    sort_by="start_time",
)
USERS_SPEC = TableSpec("users", USERS, key=("user_id",), required=("user_id",), sort_by="user_id")
USERS_HISTORY_SPEC = TableSpec(
    "users_history",
    USERS_HISTORY,
    key=("user_id", "valid_from"),
    required=("user_id", "valid_from"),
    bucket_by="user_id",
    sort_by="valid_from",
)
SONGS_SPEC = TableSpec(
    "songs", SONGS, key=("song_id",), required=("song_id", "artist_id"), bucket_by="artist_id", sort_by="song_id"
)
ARTISTS_SPEC = TableSpec("artists", ARTISTS, key=("artist_id",), required=("artist_id",), sort_by="artist_id")
TIME_SPEC = TableSpec("time", TIME, key=("start_time",), required=("start_time",), sort_by="start_time")
QUARANTINE_EVENTS_SPEC = TableSpec("quarantine_events", QUARANTINE_EVENTS)
QUARANTINE_SONGS_SPEC = TableSpec("quarantine_songs", QUARANTINE_SONGS)

FLAT_SONGPLAYS_SPEC = TableSpec("flat_songplays", FLAT_SONGPLAYS, bucket_by="user_id", sort_by="start_time")

STAGING_TABLES = (STAGING_EVENTS_SPEC, STAGING_SONGS_SPEC)
STAR_TABLES = (SONGPLAYS_SPEC, USERS_SPEC, SONGS_SPEC, ARTISTS_SPEC, TIME_SPEC)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {s.name: s for s in ALL_TABLES + (USERS_HISTORY_SPEC, FLAT_SONGPLAYS_SPEC, QUARANTINE_EVENTS_SPEC, QUARANTINE_SONGS_SPEC)}

# The eight fact columns that make a play distinct, in table order.
FACT_TUPLE = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")
