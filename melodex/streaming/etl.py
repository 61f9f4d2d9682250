"""The whole warehouse kept current while raw log lines and song files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from melodex.plans.warehouse import Warehouse
from melodex.schemas import QUARANTINE_SONGS, STAGING_EVENTS, STAGING_SONGS
from melodex.sources import jsonload
from melodex.streaming.common import batch_spec, read_batch, run_to_end, state_on_disk, write_batch
from melodex.streaming.staging import STREAM_EVENTS, STREAM_QUARANTINE
from melodex.streaming.star import add_hours, merge_songs, merge_users, start_songplays

STREAM_SONGS = batch_spec("staging_songs", STAGING_SONGS)
STREAM_SONGS_QUARANTINE = batch_spec("quarantine_songs", QUARANTINE_SONGS)


def _load_events(lines: DataFrame, paths: list[str], wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Stage arriving log lines and keep users and time current with them."""

    def load(batch: DataFrame, batch_id: int) -> None:
        good, bad = jsonload.stage_events_with_quarantine(batch, paths)
        write_batch(wh, good, STREAM_EVENTS, batch_id)
        write_batch(wh, bad, STREAM_QUARANTINE, batch_id)
        staged = read_batch(wh, STREAM_EVENTS, batch_id)
        merge_users(wh, staged)
        add_hours(wh, staged, batch_id)

    return lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _load_songs(files: DataFrame, paths: list[str], wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Stage arriving song files and keep songs and artists current with them."""

    def load(batch: DataFrame, batch_id: int) -> None:
        good, bad = jsonload.stage_songs_with_quarantine(batch, paths)
        write_batch(wh, good, STREAM_SONGS, batch_id)
        write_batch(wh, bad, STREAM_SONGS_QUARANTINE, batch_id)
        merge_songs(wh, read_batch(wh, STREAM_SONGS, batch_id))

    return files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _computed_once(rows: DataFrame) -> DataFrame:
    """``rows`` as the output of a generator, below which no later filter or join condition is copied.

    Otherwise each condition would repeat the conversion of the columns that
    it names, and the plan of the join would outgrow the driver's memory.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def stream_etl(
    lines: DataFrame, files: DataFrame, event_paths: list[str], song_paths: list[str], wh: Warehouse, checkpoint: str
) -> None:
    """Load all that has arrived on both streams since the last run into the nine warehouse tables.

    Three streams run side by side, each with its own checkpoint below
    ``checkpoint``: log lines to staging, quarantine, users and time; song
    files to staging, quarantine, songs and artists; and the fact table, for
    which plays and song records wait for each other in state on disk. So a
    song that arrives after its plays still finds them. Nothing is dropped for
    lateness, hence the state grows with all distinct song records and all
    plays. A play of a known song without a session stops the run.
    """
    jsonload.check_paths(event_paths, STAGING_EVENTS)
    jsonload.check_paths(song_paths, STAGING_SONGS)
    plays = _computed_once(jsonload.stage_events(lines, event_paths, strict=False))
    records = _computed_once(jsonload.stage_songs(files, song_paths, strict=False))
    with state_on_disk(wh.spark):
        queries = [
            start_songplays(plays, records, wh, f"{checkpoint}/songplays"),
            _load_events(lines, event_paths, wh, f"{checkpoint}/events"),
            _load_songs(files, song_paths, wh, f"{checkpoint}/songs"),
        ]
    try:
        for query in queries:
            run_to_end(query)
    finally:
        for query in queries:
            query.stop()
