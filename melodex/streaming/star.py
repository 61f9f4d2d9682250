"""Keeping the star tables current as activity rows and song records arrive.

* ``stream_songplays``: fact rows from new plays, deduplicated across the
  whole stream by Spark's state store, appended per batch.
* ``stream_hourly_play_counts``: a stateful count per hour in update mode;
  late rows update their own hour.
* ``stream_users_upsert`` / ``stream_songs_upsert``: merges into the rows of
  each key's latest version, from which the dimensions are written.
* ``stream_time_dimension``: new hours, each written once.

All write the warehouse's own tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from melodex.functions.timeparts import hour_bucket
from melodex.operators.relational import assign_surrogate_key, latest_per_key
from melodex.plans import star
from melodex.plans.warehouse import Warehouse
from melodex.schemas import FACT_TUPLE, SONGPLAYS, SPECS, STAGING_SONGS, TIME, USERS, TableSpec
from melodex.streaming.common import batch_spec, run_to_end, state_on_disk, write_batch

# Fact ids of batch b start at b * 2**40, so ids stay unique across batches and restarts.
BATCH_ID_SHIFT = 40

SONGPLAYS_STREAM = batch_spec("songplays", SONGPLAYS)


def stream_songplays(plays: DataFrame, songs: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Append fact rows for arriving activity rows; no tuple is ever written twice.

    ``plays`` streams activity rows. ``songs`` is either the static
    song-record table, joined to every micro-batch, or a stream of song
    records; then plays and songs wait for each other in the stream's state,
    whichever arrives first. Distinct tuples are tracked there as well. The
    state is checkpointed with the stream.
    """
    with state_on_disk(wh.spark):
        query = start_songplays(plays, songs, wh, checkpoint)
    run_to_end(query)
    return wh.read("songplays")


def start_songplays(plays: DataFrame, songs: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    tuples = star.songplay_tuples(plays, songs)

    def sink(batch: DataFrame, batch_id: int) -> None:
        facts = assign_surrogate_key(batch, "songplay_id", list(FACT_TUPLE), batch_id << BATCH_ID_SHIFT)
        write_batch(wh, facts, SONGPLAYS_STREAM, batch_id)

    query = tuples.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return query.trigger(availableNow=True).start()


HOURLY_STREAM = batch_spec(
    "hourly_plays_stream",
    T.StructType([T.StructField("start_time", T.TimestampNTZType()), T.StructField("plays", T.LongType())]),
)


def stream_hourly_play_counts(events: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Running play counts per floored UTC hour; every batch emits the hours it changed.

    The sink keeps each batch's updates; the current count of an hour is
    its row from the latest batch that touched it.
    """
    plays = events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    counts = plays.groupBy(hour_bucket("ts").alias("start_time")).agg(F.count(F.lit(1)).alias("plays"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(wh, batch, HOURLY_STREAM, batch_id)

    query = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_to_end(query.trigger(availableNow=True).start())
    return current_hourly_counts(wh)


def current_hourly_counts(wh: Warehouse) -> DataFrame:
    updates = wh.read(HOURLY_STREAM.name)
    return latest_per_key(updates, ["start_time"], "batch_id").select("start_time", "plays")


# What the users, songs and artists dimensions are written from: each user's latest plays, each song's newest records.
USER_PLAYS = TableSpec(
    "latest_user_plays", T.StructType([*USERS.fields, T.StructField("ts", T.LongType())]), key=("user_id",), bucket_by="user_id"
)
SONG_RECORDS = TableSpec("latest_song_records", STAGING_SONGS, key=("song_id",), bucket_by="song_id")


def _replace_if_changed(wh: Warehouse, rows: DataFrame, spec: TableSpec) -> None:
    """Write a new version of the table ``spec`` unless it holds exactly ``rows`` already."""
    held = wh.read(spec.name)
    if not (rows.exceptAll(held).isEmpty() and held.exceptAll(rows).isEmpty()):
        wh.replace(rows, spec)


def _merge_latest(wh: Warehouse, batch: DataFrame, kept: TableSpec, version: str, tables: dict[str, Callable]) -> None:
    """Merge ``batch`` into ``kept``, which holds the rows at each key's largest ``version``, and bring ``tables`` up to date.

    Every table changes by a complete new version, so a stop at any point
    loses no row, and a batch that is merged again finishes what was left.
    """
    for spec in (kept, *map(SPECS.get, tables)):
        wh.finish_replacement(spec.name)
        wh.create_table(spec)
    incoming = latest_per_key(batch.select(*kept.columns), [kept.key[0]], version).distinct()
    merged = latest_per_key(wh.read(kept.name).unionByName(incoming), [kept.key[0]], version).distinct()
    _replace_if_changed(wh, merged, kept)
    for table, build in tables.items():
        _replace_if_changed(wh, build(wh.read(kept.name)), SPECS[table])


def merge_users(wh: Warehouse, events: DataFrame) -> None:
    """Bring the users table up to date with a batch of activity rows."""
    users = {"users": lambda plays: plays.select(*USERS.fieldNames()).distinct()}
    _merge_latest(wh, star.filter_plays(events), USER_PLAYS, "ts", users)


def merge_songs(wh: Warehouse, records: DataFrame) -> None:
    """Bring the songs and artists tables up to date with a batch of song records."""
    complete = records.where("song_id is not null and artist_id is not null and num_songs is not null")
    _merge_latest(wh, complete, SONG_RECORDS, "num_songs", {"songs": star.build_songs, "artists": star.build_artists})


def stream_users_upsert(events: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Keep each user's rows at the largest play time seen so far, ties kept.

    A batch that changes a user writes the table anew. Its size follows the
    number of users, not of plays; a longer trigger interval makes that rarer.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_users(wh, batch)

    query = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_to_end(query.trigger(availableNow=True).start())
    return wh.read("users")


def stream_songs_upsert(records: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Keep each song's records at the largest version seen so far; returns the songs rows.

    The artists table is written from the same records, so both stay equal to
    their batch builders.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_songs(wh, batch)

    query = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_to_end(query.trigger(availableNow=True).start())
    return wh.read("songs")


TIME_STREAM = batch_spec("time", TIME)


def add_hours(wh: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Write the play hours of a batch that no earlier batch has, with their calendar parts."""
    wh.create_table(TIME_STREAM)
    earlier = wh.spark.table(wh.name("time")).where(F.col("batch_id") < batch_id).select("start_time")
    write_batch(wh, star.build_time(events).join(earlier, "start_time", "left_anti"), TIME_STREAM, batch_id)


def stream_time_dimension(events: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Add each new play hour to the time table once, with its calendar parts."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_hours(wh, batch, batch_id)

    query = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_to_end(query.trigger(availableNow=True).start())
    return wh.read("time")
