"""Streaming jobs: results equal the batch builders, also across restarts with new files."""

import tempfile
import time

import pytest

from melodex import jobs
from melodex.plans import analytics, star
from melodex.plans.warehouse import Warehouse
from melodex.sources import jsonload
from melodex.streaming import common, staging
from melodex.streaming import star as sstar


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_inputs(spark, sf0001):
    """The activity log and raw lines split into four files each, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="melodex-stream-")
    play_log = spark.read.parquet(f"{sf0001}/play_log.parquet")
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    play_log.repartition(4).write.parquet(f"{folder}/plays")
    lines.repartition(4).write.parquet(f"{folder}/lines")
    return folder, play_log, lines


def stream(spark, path, schema, max_files=None):
    return common.read_stream(spark, path, "*.parquet", schema, max_files)


def test_stream_songplays_across_restart(spark, sf0001, split_inputs):
    folder, play_log, _ = split_inputs
    songs = spark.read.parquet(f"{sf0001}/song_records.parquet")
    wh = Warehouse.fresh(spark, "s")
    ckpt = common.new_checkpoint(spark, "t")
    files = sorted(p for p in __import__("glob").glob(f"{folder}/plays/*.parquet"))
    later = tempfile.mkdtemp(prefix="melodex-stream-")
    import shutil

    for f in files[:2]:
        shutil.copy(f, later)
    sstar.stream_songplays(stream(spark, later, play_log.schema, 1), songs, wh, ckpt)
    for f in files[2:]:
        shutil.copy(f, later)
    got = sstar.stream_songplays(stream(spark, later, play_log.schema, 1), songs, wh, ckpt)
    expected = star.build_songplays(play_log, songs).drop("songplay_id")
    assert rows(got.drop("songplay_id")) == rows(expected)
    ids = [r.songplay_id for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 0


def test_stream_dimensions_and_counts_equal_batch(spark, sf0001, split_inputs):
    folder, play_log, _ = split_inputs
    wh = Warehouse.fresh(spark, "s")
    events = stream(spark, f"{folder}/plays", play_log.schema, 1)
    users = sstar.stream_users_upsert(events, wh, common.new_checkpoint(spark, "u"))
    assert rows(users) == rows(star.build_users(play_log))
    hourly = sstar.stream_hourly_play_counts(events, wh, common.new_checkpoint(spark, "h"))
    assert rows(hourly) == rows(analytics.hourly_play_counts(play_log))
    hours = sstar.stream_time_dimension(events, wh, common.new_checkpoint(spark, "tm"))
    assert rows(hours) == rows(star.build_time(play_log))


def test_stream_songs_upsert_equals_batch(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/song_records.parquet")
    folder = tempfile.mkdtemp(prefix="melodex-stream-")
    records.repartition(3).write.parquet(f"{folder}/songs")
    wh = Warehouse.fresh(spark, "s")
    got = sstar.stream_songs_upsert(
        stream(spark, f"{folder}/songs", records.schema, 1), wh, common.new_checkpoint(spark, "s")
    )
    assert rows(got) == rows(star.build_songs(records))
    assert rows(wh.read("artists")) == rows(star.build_artists(records))


def test_stream_staging_equals_batch_quarantine_load(spark, sf0001, split_inputs):
    folder, _, lines = split_inputs
    paths = jsonload.path_list(spark.read.parquet(f"{sf0001}/json_paths.parquet"), "events")
    wh = Warehouse.fresh(spark, "s")
    ckpt = common.new_checkpoint(spark, "st")
    for _ in range(2):  # a second start from the same checkpoint finds nothing new
        common.run_to_end(staging.stream_stage_events(stream(spark, f"{folder}/lines", lines.schema, 2), paths, wh, ckpt))
    good, _ = jsonload.stage_events_with_quarantine(lines, paths)
    assert rows(wh.read("staging_events")) == rows(good.drop("file", "line_no"))


def test_daily_plays_under_watermark_report_every_day(spark, sf0001, split_inputs):
    folder, play_log, lines = split_inputs
    paths = jsonload.path_list(spark.read.parquet(f"{sf0001}/json_paths.parquet"), "events")
    got = staging.stream_daily_plays(
        stream(spark, f"{folder}/lines", lines.schema), paths, Warehouse.fresh(spark, "s"), common.new_checkpoint(spark, "d")
    )
    good, _ = jsonload.stage_events_with_quarantine(lines, paths)
    from melodex.functions.timeparts import epoch_day

    plays = good.where("page = 'NextSong' and ts is not null")
    expected = plays.groupBy(epoch_day("ts").alias("day")).count()
    # One batch holds every line, so no line is later than the watermark.
    assert rows(got) == rows(expected)


def test_daily_plays_drop_lines_behind_the_watermark(spark, tmp_path):
    day = 86_400_000
    base = 20_000 * day

    def line(ts):
        return ('{"page": "NextSong", "ts": %d}' % ts,)

    # Invented log lines: the second file holds one line far behind the newest event time.
    spark.createDataFrame([line(base + 10 * day), line(base + 10 * day + 5)], "line string").coalesce(1).write.parquet(
        str(tmp_path / "in" / "a")
    )
    time.sleep(1.5)  # files are taken in modification-time order
    spark.createDataFrame([line(base), line(base + 10 * day + 9)], "line string").coalesce(1).write.parquet(
        str(tmp_path / "in" / "b")
    )
    from tests.test_jsonload import EVENT_PATHS

    src = (
        spark.readStream.schema("line string").option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
    )
    got = staging.stream_daily_plays(src, EVENT_PATHS, Warehouse.fresh(spark, "s"), common.new_checkpoint(spark, "w"))
    assert [(r.day.toordinal() - 719163, r.plays) for r in got.collect()] == [(20_010, 3)]


def test_stream_songplays_stops_without_writing_an_unsessioned_match(spark, sf0001, tmp_path):
    from melodex.schemas import STAGING_EVENTS
    from tests.test_star import ev

    songs = spark.read.parquet(f"{sf0001}/song_records.parquet")
    s = songs.where("song_id is not null and artist_id is not null and duration is not null").first()
    rows = [
        ev(artist=s.artist_name, song=s.title, length=s.duration, ts=1_745_000_000_000, user_id=1, session_id=None),
        ev(artist=s.artist_name, song=s.title, length=s.duration, ts=1_745_000_000_000, user_id=2, session_id=7),
    ]
    spark.createDataFrame(rows, STAGING_EVENTS).coalesce(1).write.parquet(str(tmp_path / "plays"))
    wh = Warehouse.fresh(spark, "s")
    with pytest.raises(Exception, match="session_id"):
        sstar.stream_songplays(
            stream(spark, str(tmp_path / "plays"), STAGING_EVENTS), songs, wh, common.new_checkpoint(spark, "n")
        )
    assert not wh.exists(sstar.SONGPLAYS_STREAM.name) or wh.read(sstar.SONGPLAYS_STREAM.name).count() == 0


def test_jobs_stream_tables_of_several_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="melodex-parts-")
    for name in ("play_log", "song_records", "log_lines", "song_files", "json_paths"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    events = spark.read.parquet(f"{folder}/play_log.parquet")
    songs = spark.read.parquet(f"{folder}/song_records.parquet")
    facts = jobs.stream_songplays(spark, folder).drop("songplay_id")
    assert rows(facts) == rows(star.build_songplays(events, songs).drop("songplay_id"))
    assert rows(jobs.stream_users_upsert(spark, folder)) == rows(star.build_users(events))
    assert rows(jobs.stream_songs_upsert(spark, folder)) == rows(star.build_songs(songs))
    assert rows(jobs.stream_time_dimension(spark, folder)) == rows(star.build_time(events))
    assert rows(jobs.stream_hourly_play_counts(spark, folder)) == rows(analytics.hourly_play_counts(events))
    assert rows(jobs.stream_stage_events(spark, folder)) == rows(jobs.stage_events_with_quarantine(spark, folder))
    assert jobs.stream_daily_plays_with_watermark(spark, folder).count() > 0
