"""Adding a delivery of raw log lines and song files to a filled warehouse.

The star tables end up with the rows that their builders give over all
staging rows, but only what the delivery touches is computed: its own plays,
earlier plays of the song records that it adds, and the users, songs and artists
that occur in it.

A delivery is checked and its changes are computed before any table is
written. Each write can be repeated, and the changes are noted before the
first one, so a run that stops anywhere is simply started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.operators.relational import assign_surrogate_key, filter_not_null, probably_in
from melodex.plans import star
from melodex.plans.pipeline import STAGING_ORDER, STAR_ORDER, next_songplay_id
from melodex.plans.warehouse import Warehouse
from melodex.schemas import FACT_TUPLE, TableSpec
from melodex.session import stored
from melodex.sources import jsonload

# Rows that each delivery adds to and removes from each table; table_name is NULL in the row that ends a delivery.
CHANGES = TableSpec(
    "delivery_changes",
    T.StructType(
        [
            T.StructField("delivery", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("added", T.LongType()),
            T.StructField("removed", T.LongType()),
        ]
    ),
)


def new_songplays(known: DataFrame, events: DataFrame, songs: DataFrame, all_events: DataFrame, earlier_songs: DataFrame) -> DataFrame:
    """Fact tuples that ``events`` and the new song records ``songs`` add to those ``known``.

    They come from the delivered plays, and from earlier plays that match a
    record as none of ``earlier_songs`` does. Of the earlier plays and known
    facts, only those that may take part are shuffled.
    """
    of_plays = star.songplay_tuples(events, earlier_songs.unionByName(songs))
    match = ["artist_name", "title", "duration"]
    columns = [*match, "song_id", "artist_id"]
    earlier_records = probably_in(earlier_songs.select(columns), columns, songs, columns)
    records = stored(songs.select(columns).subtract(earlier_records), "new_matches")
    of_songs = star.songplay_tuples(probably_in(all_events, ["artist", "song", "length"], records, match), records)
    found = stored(of_plays.union(of_songs).distinct(), "delivered_facts")
    session = ["user_id", "session_id"]
    return found.subtract(probably_in(known.select(*FACT_TUPLE), session, found, session))


def rebuilt_users(events: DataFrame, all_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids of users who play in ``events``, their rows of the users dimension)."""
    users = filter_not_null(star.filter_plays(events), ["user_id", "ts"]).select("user_id").distinct()
    return users, star.build_users(all_events.join(users, "user_id", "left_semi"))


def rebuilt_songs(songs: DataFrame, all_songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids of the songs in ``songs``, their rows of the songs dimension)."""
    ids = filter_not_null(songs, ["song_id", "artist_id", "num_songs"]).select("song_id").distinct()
    return ids, star.build_songs(all_songs.join(ids, "song_id", "left_semi"))


def rebuilt_artists(songs: DataFrame, all_songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids of artists whom the songs in ``songs`` name or named, their rows of the artists dimension).

    A newer record can take a song from one artist to another, so all
    records of the songs count, and then all songs of those artists.
    """
    ids, _ = rebuilt_songs(songs, all_songs)
    artists = all_songs.join(ids, "song_id", "left_semi").select("artist_id").distinct().where("artist_id is not null")
    their_songs = all_songs.join(artists, "artist_id", "left_semi").select("song_id").distinct()
    rows = star.build_artists(all_songs.join(their_songs, "song_id", "left_semi"))
    return artists, rows.join(artists, "artist_id", "left_semi")


def _noted(wh: Warehouse, delivery: str) -> DataFrame:
    return wh.read(CHANGES.name).where(F.col("delivery") == delivery)


def _note(wh: Warehouse, rows: list[tuple]) -> None:
    wh.spark.createDataFrame(rows, CHANGES.schema).coalesce(1).write.insertInto(wh.name(CHANGES.name))


def add_delivery(
    wh: Warehouse, delivery: str, lines: DataFrame, files: DataFrame, event_paths: list[str], song_paths: list[str]
) -> DataFrame:
    """Load ``lines`` and ``files`` into staging and bring the star tables up to date (floor hours).

    ``delivery`` names this delivery; a finished one is not loaded again.
    Song plays keep their ids and new ones continue after the largest. A bad
    document or a matched play without a session fails the run before it
    changes a table. Returns (table_name, added, removed, row_count).
    """
    wh.create_table(CHANGES)
    if _noted(wh, delivery).where("table_name is null").isEmpty():
        _load(wh, delivery, lines, files, event_paths, song_paths)
    changes = _noted(wh, delivery).where("table_name is not null").select("table_name", "added", "removed")
    return changes.join(wh.row_counts(STAGING_ORDER + STAR_ORDER), "table_name")


def _load(
    wh: Warehouse, delivery: str, lines: DataFrame, files: DataFrame, event_paths: list[str], song_paths: list[str]
) -> None:
    events = stored(jsonload.stage_events(lines, event_paths), "delivered_events")
    songs = stored(jsonload.stage_songs(files, song_paths), "delivered_songs")
    for table in STAGING_ORDER + STAR_ORDER:
        wh.undo_stopped_append(table)
    # After a stop, staging may hold the delivered events already; no builder minds repeated rows.
    all_events = wh.read("staging_events").unionByName(events)
    earlier_songs = wh.read("staging_songs")
    all_songs = earlier_songs.unionByName(songs)
    # A record that is staged already changes no star table.
    records = stored(songs.select(earlier_songs.columns).subtract(earlier_songs), "new_records")

    facts = stored(new_songplays(wh.read("songplays"), events, records, all_events, earlier_songs), "new_facts")
    hours = stored(star.build_time(events).join(wh.read("time"), "start_time", "left_anti"), "new_hours")
    added = {"staging_events": events, "staging_songs": songs, "songplays": facts, "time": hours}
    changes = [(delivery, table, rows.count(), 0) for table, rows in added.items()]
    renewed = {}
    for table, (ids, rows) in {
        "users": rebuilt_users(events, all_events),
        "songs": rebuilt_songs(records, all_songs),
        "artists": rebuilt_artists(records, all_songs),
    }.items():
        ids, rows = stored(ids, f"touched_{table}"), stored(rows.select(wh.read(table).columns), f"renewed_{table}")
        earlier = wh.read(table).join(ids, ids.columns, "left_semi").select(rows.columns)
        gained, lost = rows.subtract(earlier).count(), earlier.subtract(rows).count()
        changes.append((delivery, table, gained, lost))
        if gained or lost:
            renewed[table] = ids, rows
    if _noted(wh, delivery).isEmpty():
        _note(wh, changes)

    wh.append_once(events, "staging_events", delivery)
    numbered = assign_surrogate_key(facts, "songplay_id", list(FACT_TUPLE), next_songplay_id(wh))
    wh.append_once(numbered, "songplays", delivery)
    for table, (ids, rows) in renewed.items():
        others = wh.read(table).join(ids, ids.columns, "left_anti")
        wh.replace(others.unionByName(rows), table)
    wh.append_once(hours, "time", delivery)
    # Last, since a restarted run takes staged song records as known to the star tables.
    wh.append_once(songs, "staging_songs", delivery)
    _note(wh, [(delivery, None, None, None)])
