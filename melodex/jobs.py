"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler calls. ``data_dir`` holds the raw
tables as ``<name>.parquet``: ``play_log`` and ``song_records`` (the typed
staging rows), ``log_lines`` and ``song_files`` (raw JSON) and
``json_paths`` (key-to-column path lists). Jobs that store tables write
them into a fresh database of the session catalog and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from melodex.plans import analytics, delivery, erasure, graph, ml, pipeline, planning, quality, star, timelines
from melodex.plans.warehouse import Warehouse
from melodex.sources import jsonload, resumable
from melodex.session import stored
from melodex.sources.tables import play_log, read_table, song_records, spread, table_path
from melodex.streaming import common as stream_common
from melodex.streaming import staging as stream_staging
from melodex.streaming import star as stream_star
from melodex.streaming.etl import stream_etl as stream_etl_tables

# The month that splits the activity log into two batches for the incremental fact load.
INCREMENTAL_CUT_MS = 1746057600000  # 2025-05-01 00:00 UTC

# The last full week of the activity log, 2025-05-25 00:00 UTC on: forecasts of it can be compared with its plays.
FORECAST_WEEK_MS = 1748131200000

# Every load writes a file per bucket, so a table that takes many small ones starts with few buckets.
DAILY_LOAD_BUCKETS = 8

EXAMPLE_YEAR = 2025
EXAMPLE_MONTH = 4


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return play_log(spark, data_dir), song_records(spark, data_dir)


def _write_and_read(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.append(df, table)
    return wh.read(table)


# -- star builders ------------------------------------------------------------
def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the songplays fact table (floor hours)."""
    ev, so = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_songplays(ev, so, "floor"), "songplays")


def build_songplays_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store songplays with the legacy shifted start times."""
    ev, so = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_songplays(ev, so, "shifted"), "songplays")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, _ = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_users(ev), "users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, so = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_songs(so), "songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    _, so = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_artists(so), "artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, _ = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_time(ev, "floor"), "time")


def build_time_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, _ = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_time(ev, "shifted"), "time")


# -- analytic queries -----------------------------------------------------------
def _facts(spark: SparkSession, data_dir: str, hour_mode: str = "floor") -> DataFrame:
    """Fact tuples without ids: what every count over songplays needs."""
    ev, so = _inputs(spark, data_dir)
    return star.songplay_tuples(ev, so, hour_mode)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact tuples with repeats, for results that repeats cannot change; only the columns used are shuffled."""
    ev, so = _inputs(spark, data_dir)
    return star.matched_tuples(ev, so)


def _hourly(spark: SparkSession, data_dir: str, hour_mode: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    lo, hi = analytics.month_play_window(EXAMPLE_YEAR, EXAMPLE_MONTH, hour_mode)
    # Only events of the month's window can land in it; the range reaches the scan.
    ev = ev.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    facts = star.songplay_tuples(ev, so, hour_mode)
    return analytics.hourly_activity(facts, star.build_time(ev, hour_mode), EXAMPLE_YEAR, EXAMPLE_MONTH)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per hour of April 2025, oldest hour first."""
    return _hourly(spark, data_dir, "floor")


def hourly_activity_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``hourly_activity`` over the legacy shifted start times."""
    return _hourly(spark, data_dir, "shifted")


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artists with their names."""
    ev, so = _inputs(spark, data_dir)
    return analytics.top_artists(star.songplay_tuples(ev, so), star.build_artists(so))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs with their titles."""
    ev, so = _inputs(spark, data_dir)
    return analytics.top_songs(star.songplay_tuples(ev, so), star.build_songs(so))


def top_artists_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_artists_per_month(_facts(spark, data_dir))


def plays_per_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    return analytics.plays_per_weekday_hour(star.songplay_tuples(ev, so), star.build_time(ev))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_active_users(_facts(spark, data_dir))


def plays_by_level_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.plays_by_level_month(_facts(spark, data_dir))


def user_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_play_counts(_facts(spark, data_dir))


def artist_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.artist_listener_counts(_facts(spark, data_dir))


def artist_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist and week: listeners and those who return the next week."""
    return analytics.artist_weekly_retention(_facts(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_listeners_per_artist(_matches(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_active_users(play_log(spark, data_dir))


def approx_play_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_play_length_percentiles(play_log(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_hitter_songs(_facts(spark, data_dir))


def sample_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sample_plays(play_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour the most songs that were playing at the same moment."""
    return timelines.peak_concurrent_plays(play_log(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who play songs in several sessions at the same time."""
    return timelines.shared_accounts(play_log(spark, data_dir))


def next_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each song was played right after another, and its share of all that followed."""
    return timelines.next_song_counts(play_log(spark, data_dir))


def listener_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the week of their first play, and how many of them play in every later week."""
    return planning.listener_cohorts(play_log(spark, data_dir))


def artist_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's subscription income divided among artists by what every paying listener played."""
    ev, so = _inputs(spark, data_dir)
    return planning.artist_payouts(star.songplay_tuples(ev, so, guard=False))


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays expected in every hour of the log's last full week, beside those that fell in it."""
    return planning.forecast_hourly_plays(play_log(spark, data_dir), FORECAST_WEEK_MS)


def users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store every state of the users' attributes with the time it was valid."""
    return _write_and_read(spark, timelines.users_history(play_log(spark, data_dir)), "users_history")


# -- data-quality reports ----------------------------------------------------------
def latest_song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_song_versions(song_records(spark, data_dir))


def match_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    return quality.matched_play_pairs(ev, so)


def epoch_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.epoch_time_parts(play_log(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    return quality.unmatched_plays(ev, so)


def near_miss_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    return quality.near_miss_plays(ev, so)


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    facts = star.build_songplays(ev, so)
    return quality.fact_orphans(facts, star.build_songs(so), star.build_artists(so))


def time_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    return quality.time_coverage_check(star.songplay_tuples(ev, so), star.build_time(ev))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.level_changes(play_log(spark, data_dir))


def song_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.song_version_history(song_records(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_name_variants(song_records(spark, data_dir))


def repeated_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_log_rows(play_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_summary(play_log(spark, data_dir))


def cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled, with their level then and their activity before."""
    return quality.cancelled_users(play_log(spark, data_dir))


def _star_candidates(spark: SparkSession, data_dir: str, guard: bool = True) -> dict[str, DataFrame]:
    ev, so = _inputs(spark, data_dir)
    return {
        "songplays": star.build_songplays(ev, so, guard=guard),
        "users": star.build_users(ev),
        "songs": star.build_songs(so),
        "artists": star.build_artists(so),
        "time": star.build_time(ev),
    }


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_star_keys(_star_candidates(spark, data_dir))


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of required columns over the unguarded builder outputs."""
    return quality.required_column_check(_star_candidates(spark, data_dir, guard=False))


# -- JSON staging loads -----------------------------------------------------------------
def _raw(spark: SparkSession, data_dir: str):
    lines = spread(read_table(spark, data_dir, "log_lines"))
    files = spread(read_table(spark, data_dir, "song_files"))
    paths = read_table(spark, data_dir, "json_paths")
    return lines, files, paths


def stage_events_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of raw log lines into staging events; any bad line fails the job."""
    lines, _, paths = _raw(spark, data_dir)
    event_paths = jsonload.path_list(paths, "events")
    return _write_and_read(spark, jsonload.stage_events(lines, event_paths), "staging_events")


def stage_songs_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of raw song files into staging songs; any bad file fails the job."""
    _, files, paths = _raw(spark, data_dir)
    song_paths = jsonload.path_list(paths, "songs")
    return _write_and_read(spark, jsonload.stage_songs(files, song_paths), "staging_songs")


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, _, paths = _raw(spark, data_dir)
    return jsonload.validate_log_lines(lines, jsonload.path_list(paths, "events"))


def validate_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    _, files, paths = _raw(spark, data_dir)
    return jsonload.validate_song_files(files, jsonload.path_list(paths, "songs"))


def stage_events_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load good log lines into staging events; bad lines go to the quarantine table."""
    lines, _, paths = _raw(spark, data_dir)
    wh = Warehouse.fresh(spark)
    pipeline.stage_with_quarantine(wh, lines, jsonload.path_list(paths, "events"), "events")
    return wh.read("staging_events")


def stage_songs_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load good song files into staging songs; bad files go to the quarantine table."""
    _, files, paths = _raw(spark, data_dir)
    wh = Warehouse.fresh(spark)
    pipeline.stage_with_quarantine(wh, files, jsonload.path_list(paths, "songs"), "songs")
    return wh.read("staging_songs")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, _, paths = _raw(spark, data_dir)
    good, _ = jsonload.stage_events_with_quarantine(lines, jsonload.path_list(paths, "events"))
    return quality.late_arrivals(good.select("file", "ts"), lines)


def trace_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file and fate, how many of its lines reach the fact table or are lost on the way."""
    lines, files, paths = _raw(spark, data_dir)
    return quality.trace_log_lines(lines, files, jsonload.path_list(paths, "events"), jsonload.path_list(paths, "songs"))


def resume_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log files in committed units; a first run stops after one unit, a restart finishes."""
    lines, _, paths = _raw(spark, data_dir)
    event_paths = jsonload.path_list(paths, "events")
    wh = Warehouse.fresh(spark)
    resumable.resume_staging_load(wh, lines, event_paths, max_commits=1)
    return resumable.resume_staging_load(wh, lines, event_paths)


# -- warehouse runs -------------------------------------------------------------------------
def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the five star tables from the staging rows; row count per table."""
    ev, so = _inputs(spark, data_dir)
    return pipeline.populate_star(Warehouse.fresh(spark), ev, so)


def rerun_populate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appending fills without a reset: every star table holds each row twice."""
    ev, so = _inputs(spark, data_dir)
    wh = Warehouse.fresh(spark)
    pipeline.populate_star(wh, ev, so)
    return pipeline.populate_star(wh, ev, so)


def populate_star_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A replacing fill over tables that already hold an earlier run gives the clean result."""
    ev, so = _inputs(spark, data_dir)
    wh = Warehouse.fresh(spark)
    pipeline.populate_star(wh, ev, so, tables=("songplays", "users"))
    return pipeline.populate_star(wh, ev, so, mode="overwrite")


def append_songplays_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    return pipeline.append_songplays_in_batches(Warehouse.fresh(spark), ev, so, [INCREMENTAL_CUT_MS])


def write_songplays_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store songplays bucketed by user_id and sorted by start_time inside each bucket file."""
    ev, so = _inputs(spark, data_dir)
    wh = Warehouse.fresh(spark)
    pipeline.write_star_layout(wh, {"songplays": star.build_songplays(ev, so)})
    return wh.read("songplays")


def write_dimension_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, so = _inputs(spark, data_dir)
    dims = {
        "users": star.build_users(ev),
        "songs": star.build_songs(so),
        "artists": star.build_artists(so),
        "time": star.build_time(ev),
    }
    return pipeline.write_star_layout(Warehouse.fresh(spark), dims)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict full run: JSON to staging to star; a bad document stops the run."""
    lines, files, paths = _raw(spark, data_dir)
    return pipeline.run_etl(Warehouse.fresh(spark), lines, files, paths, quarantine=False)


def run_etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant full run: bad documents are quarantined, the star is filled from good rows."""
    lines, files, paths = _raw(spark, data_dir)
    return pipeline.run_etl(Warehouse.fresh(spark), lines, files, paths, quarantine=True)


def flat_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all song plays with the attributes of their user, song, artist and hour in one table."""
    ev, so = _inputs(spark, data_dir)
    return _write_and_read(spark, star.build_flat_songplays(ev, so), "flat_songplays")


def compact_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging events day by day, then merge the small files that this leaves; the table's rows.

    The merged table gets as many buckets as the session's shuffles have partitions.
    """
    daily = Warehouse.fresh(spark, buckets=DAILY_LOAD_BUCKETS)
    pipeline.append_events_by_day(daily, play_log(spark, data_dir))
    wh = Warehouse(spark, daily.database)
    wh.compact("staging_events")
    return wh.read("staging_events")


def incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the valid raw files to a filled warehouse; rows added, removed and now held per table."""
    ev, so = _inputs(spark, data_dir)
    wh = Warehouse.fresh(spark)
    wh.append(ev, "staging_events")
    wh.append(so, "staging_songs")
    pipeline.populate_star(wh, ev, so)
    lines, files = (spread(read_table(spark, data_dir, t)) for t in ("valid_log_lines", "valid_song_files"))
    paths = read_table(spark, data_dir, "json_paths")
    event_paths, song_paths = jsonload.path_list(paths, "events"), jsonload.path_list(paths, "songs")
    return delivery.add_delivery(wh, "valid raw files", lines, files, event_paths, song_paths)


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who cancelled from a filled warehouse; rows removed and left per table."""
    ev, so = _inputs(spark, data_dir)
    wh = Warehouse.fresh(spark)
    wh.append(ev, "staging_events")
    pipeline.populate_star(wh, ev, so, tables=("songplays", "users"))
    return erasure.erase_cancelled_users(wh)


def warehouse_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the star tables and store the row, NULL and distinct counts of their columns with them."""
    ev, so = _inputs(spark, data_dir)
    wh = Warehouse.fresh(spark)
    pipeline.populate_star(wh, ev, so)
    return wh.collect_statistics(pipeline.STAR_ORDER)


# -- streaming --------------------------------------------------------------------------------
def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` read as a stream of arriving files."""
    schema = read_table(spark, data_dir, name).schema
    return stream_common.read_table_stream(spark, table_path(data_dir, name), schema)


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw log lines into staging events (bad lines quarantined), exactly once."""
    paths = jsonload.path_list(read_table(spark, data_dir, "json_paths"), "events")
    wh = Warehouse.fresh(spark)
    query = stream_staging.stream_stage_events(
        _stream(spark, data_dir, "log_lines"), paths, wh, stream_common.new_checkpoint(spark, "stage_events")
    )
    stream_common.run_to_end(query)
    return wh.read("staging_events")


def stream_daily_plays_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily play counts from streamed log lines, dropping lines later than two days behind."""
    paths = jsonload.path_list(read_table(spark, data_dir, "json_paths"), "events")
    return stream_staging.stream_daily_plays(
        _stream(spark, data_dir, "log_lines"),
        paths,
        Warehouse.fresh(spark),
        stream_common.new_checkpoint(spark, "daily_plays"),
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_star.stream_songplays(
        _stream(spark, data_dir, "play_log"),
        song_records(spark, data_dir),
        Warehouse.fresh(spark),
        stream_common.new_checkpoint(spark, "songplays"),
    )


def stream_hourly_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_star.stream_hourly_play_counts(
        _stream(spark, data_dir, "play_log"), Warehouse.fresh(spark), stream_common.new_checkpoint(spark, "hourly")
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_star.stream_users_upsert(
        _stream(spark, data_dir, "play_log"), Warehouse.fresh(spark), stream_common.new_checkpoint(spark, "users")
    )


def stream_songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_star.stream_songs_upsert(
        _stream(spark, data_dir, "song_records"), Warehouse.fresh(spark), stream_common.new_checkpoint(spark, "songs")
    )


def stream_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_star.stream_time_dimension(
        _stream(spark, data_dir, "play_log"), Warehouse.fresh(spark), stream_common.new_checkpoint(spark, "time")
    )


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the whole warehouse from streams of raw log lines and song files; its plays with all their attributes."""
    paths = read_table(spark, data_dir, "json_paths")
    wh = Warehouse.fresh(spark)
    stream_etl_tables(
        _stream(spark, data_dir, "log_lines"),
        _stream(spark, data_dir, "song_files"),
        jsonload.path_list(paths, "events"),
        jsonload.path_list(paths, "songs"),
        wh,
        stream_common.new_checkpoint(spark, "etl"),
    )
    return star.flat_songplays(*[wh.read(t) for t in pipeline.STAR_ORDER])


# -- co-listening graph ------------------------------------------------------------------------
def artist_colisten_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_components(_matches(spark, data_dir))


def artist_colisten_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_rank(_matches(spark, data_dir))


# -- listener models --------------------------------------------------------------------------
def predict_paid_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.predict_paid_upgrade(play_log(spark, data_dir))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.user_taste_clusters(_facts(spark, data_dir))


def recommend_songs_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed songs per user from the plays of listeners with similar taste."""
    return ml.recommend_songs_for_users(stored(_facts(spark, data_dir), "facts"))


def artist_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist and ISO week: listeners, those who return the next week, and their share."""
    return analytics.artist_retention_by_week(match_plays_to_songs(spark, data_dir))


def plays_per_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of session lengths in plays and in minutes."""
    return quality.session_lengths(session_summary(spark, data_dir))


def reset_and_run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven tables from valid raw files; rows and NULL values of each."""
    wh = Warehouse.fresh(spark)
    pipeline.reset_warehouse(wh)
    lines, files = read_table(spark, data_dir, "valid_log_lines"), read_table(spark, data_dir, "valid_song_files")
    pipeline.run_etl(wh, lines, files, read_table(spark, data_dir, "json_paths"))
    return wh.null_counts(pipeline.STAGING_ORDER + pipeline.STAR_ORDER)
