"""End-to-end runs: staging loads, star fills and the full ETL.

Tables are filled in a fixed order: staging events, staging
songs, then songplays, users, songs, artists and time. Each step is one
write job; a failure stops the run and leaves earlier writes in place.

``mode='append'`` adds to existing tables (a rerun without a reset
doubles every table); ``mode='overwrite'`` replaces each table, so a run
after any earlier partial or complete run gives the clean result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions.timeparts import MS_PER_DAY
from melodex.plans import star
from melodex.plans.warehouse import Warehouse
from melodex.schemas import (
    ALL_TABLES,
    QUARANTINE_EVENTS_SPEC,
    QUARANTINE_SONGS_SPEC,
    STAGING_EVENTS,
    STAGING_SONGS,
    TableSpec,
)
from melodex.session import stored
from melodex.sources import jsonload

STAR_ORDER = ("songplays", "users", "songs", "artists", "time")
STAGING_ORDER = ("staging_events", "staging_songs")


def reset_warehouse(wh: Warehouse) -> None:
    """Drop, then create, the seven warehouse tables."""
    wh.reset(ALL_TABLES)


def next_songplay_id(wh: Warehouse) -> int:
    """One past the largest stored fact id (0 for an empty table)."""
    if not wh.exists("songplays"):
        return 0
    top = wh.max_value("songplays", "songplay_id")
    return 0 if top is None else int(top) + 1


def populate_star(
    wh: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    hour_mode: str = "floor",
    mode: str = "append",
    tables: Sequence[str] = STAR_ORDER,
) -> DataFrame:
    """Fill the star tables from staging rows, in order; returns their row counts."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    write = wh.append if mode == "append" else wh.overwrite
    builders = {
        "songplays": lambda: star.build_songplays(
            events, songs, hour_mode, next_songplay_id(wh) if mode == "append" else 0
        ),
        "users": lambda: star.build_users(events),
        "songs": lambda: star.build_songs(songs),
        "artists": lambda: star.build_artists(songs),
        "time": lambda: star.build_time(events, hour_mode),
    }
    for name in tables:
        write(builders[name](), name)
    return wh.row_counts(list(tables))


def stage_with_quarantine(wh: Warehouse, text: DataFrame, paths: list[str], kind: str, mode: str = "append") -> list[str]:
    """Stage the good documents of ``text`` and set the bad ones aside; ``kind`` is events or songs.

    Documents are parsed and converted once, into a stored table that both
    writes read. Returns the names of the tables written.
    """
    text_col, schema, keys = {
        "events": ("line", STAGING_EVENTS, ["file", "line_no"]),
        "songs": ("body", STAGING_SONGS, ["path"]),
    }[kind]
    parsed = stored(jsonload.extract(text, text_col, paths, schema), f"parsed_{kind}")
    write = wh.append if mode == "append" else wh.overwrite
    tables = [f"staging_{kind}", f"quarantine_{kind}"]
    for rows, table in zip(jsonload.split_extracted(parsed, text_col, schema, keys), tables):
        write(rows, table)
    return tables


def load_staging(
    wh: Warehouse,
    lines: DataFrame,
    files: DataFrame,
    event_paths: list[str],
    song_paths: list[str],
    quarantine: bool = False,
    mode: str = "append",
) -> list[str]:
    """Load raw log lines and song files into the staging tables.

    Strict loads fail on the first bad document and commit nothing for that
    table. With ``quarantine`` good rows are staged and bad documents go to
    the quarantine tables. Returns the names of the tables written.
    """
    jsonload.check_paths(event_paths, STAGING_EVENTS)
    if not quarantine:
        write = wh.append if mode == "append" else wh.overwrite
        write(jsonload.stage_events(lines, event_paths), "staging_events")
        write(jsonload.stage_songs(files, song_paths), "staging_songs")
        return list(STAGING_ORDER)
    events = stage_with_quarantine(wh, lines, event_paths, "events", mode)
    songs = stage_with_quarantine(wh, files, song_paths, "songs", mode)
    return [events[0], songs[0], events[1], songs[1]]


def run_etl(
    wh: Warehouse,
    lines: DataFrame,
    files: DataFrame,
    paths: DataFrame,
    quarantine: bool = False,
    hour_mode: str = "floor",
    mode: str = "append",
) -> DataFrame:
    """Raw JSON to a filled star schema: load staging, then fill the star from staging."""
    specs: tuple[TableSpec, ...] = ALL_TABLES
    if quarantine:
        specs = specs + (QUARANTINE_EVENTS_SPEC, QUARANTINE_SONGS_SPEC)
    wh.create_tables(specs)
    written = load_staging(
        wh, lines, files, jsonload.path_list(paths, "events"), jsonload.path_list(paths, "songs"), quarantine, mode
    )
    populate_star(wh, wh.read("staging_events"), wh.read("staging_songs"), hour_mode, mode)
    return wh.row_counts(written + list(STAR_ORDER))


def append_songplays_in_batches(wh: Warehouse, events: DataFrame, songs: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Build the fact table batch by batch (``ts`` ranges split at ``cuts``), ids continuing.

    Each later batch is numbered from the largest stored id plus one. When
    no hour straddles a cut, the result equals one build over all events.
    """
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ts") < F.lit(hi))
        batch = events.where(cond)
        wh.append(star.build_songplays(batch, songs, "floor", next_songplay_id(wh)), "songplays")
    return wh.read("songplays")


def write_star_layout(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the given star tables with their declared layout; returns their row counts."""
    for name, df in tables.items():
        wh.overwrite(df, name)
    return wh.row_counts(list(tables))



def append_events_by_day(wh: Warehouse, events: DataFrame) -> None:
    """Append ``events`` to staging in one write per UTC day of ``ts``, and one for rows without ``ts``.

    The rows are sorted by time first, so each write reads its own day only.
    """
    by_time = stored(events.orderBy("ts"), "events_by_time")
    days = by_time.select((F.col("ts") - F.pmod("ts", F.lit(MS_PER_DAY))).alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        ts = F.col("ts")
        wh.append(by_time.where(ts.isNull() if day is None else ts.between(day, day + MS_PER_DAY - 1)), "staging_events")
