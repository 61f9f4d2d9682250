"""Reference SQL (DuckDB dialect) stating what several jobs return.

The SQL runs over the raw input tables registered as views under their own
names (``play_log``, ``song_records``, ...). Queries over the star schema
are written against ``songplays``, ``time_dim``, ``songs`` and ``artists``,
which are supplied as common table expressions built from the star SQL.
Tests compare each job's result with its reference SQL.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Star tables that analytic SQL may name, and the SQL that builds each.
STAR_SQL = {
    "songplays": "songplays_fact",
    "time_dim": "time_dimension",
    "songs": "songs_dimension",
    "artists": "artists_dimension",
    "users": "users_dimension",
}
SHIFTED_STAR_SQL = {"songplays": "songplays_fact_shifted", "time_dim": "time_dimension_shifted"}

# Staging tables under the names that star SQL reads, made from raw lines and files.
STAGED_SQL = {"play_log": "staged_event_lines", "song_records": "staged_song_files"}

# Job name -> (SQL file, star tables it reads, hour mode of those tables; "staged": floor hours, from raw lines and files).
JOB_SQL: dict[str, tuple[str, tuple[str, ...], str]] = {
    "build_songplays": ("songplays_fact", (), "floor"),
    "build_songplays_shifted": ("songplays_fact_shifted", (), "floor"),
    "build_users": ("users_dimension", (), "floor"),
    "build_songs": ("songs_dimension", (), "floor"),
    "build_artists": ("artists_dimension", (), "floor"),
    "build_time": ("time_dimension", (), "floor"),
    "build_time_shifted": ("time_dimension_shifted", (), "floor"),
    "latest_song_versions": ("latest_song_records", (), "floor"),
    "hourly_activity": ("hourly_activity_counts", ("songplays", "time_dim"), "floor"),
    "hourly_activity_shifted": ("hourly_activity_counts", ("songplays", "time_dim"), "shifted"),
    "top_artists": ("top_artists_by_plays", ("songplays", "artists"), "floor"),
    "top_songs": ("top_songs_by_plays", ("songplays", "songs"), "floor"),
    "top_artists_per_month": ("top_artists_each_month", ("songplays",), "floor"),
    "plays_per_weekday_hour": ("plays_by_weekday_hour", ("songplays", "time_dim"), "floor"),
    "daily_active_users": ("daily_listeners", ("songplays",), "floor"),
    "plays_by_level_month": ("plays_per_level_month", ("songplays",), "floor"),
    "user_play_counts": ("user_listening_summary", ("songplays",), "floor"),
    "artist_listener_counts": ("artist_listeners", ("songplays",), "floor"),
    "match_plays_to_songs": ("matched_play_pairs", (), "floor"),
    "epoch_time_parts": ("epoch_time_parts", (), "floor"),
    "unmatched_plays": ("unmatched_play_songs", (), "floor"),
    "near_miss_plays": ("near_miss_play_songs", (), "floor"),
    "fact_orphans": ("fact_rows_without_dimensions", ("songplays", "songs", "artists"), "floor"),
    "time_coverage_check": ("hours_in_one_side", ("songplays", "time_dim"), "floor"),
    "level_changes": ("subscription_level_changes", (), "floor"),
    "song_version_history": ("song_record_versions", (), "floor"),
    "artist_name_variants": ("artists_with_name_variants", (), "floor"),
    "repeated_log_rows": ("repeated_activity_rows", (), "floor"),
    "session_summary": ("listening_sessions", (), "floor"),
    "audit_star_keys": ("star_key_audit", ("songplays", "users", "songs", "artists", "time_dim"), "floor"),
    "write_songplays_layout": ("songplays_fact", (), "floor"),
    "append_songplays_incremental": ("songplays_fact", (), "floor"),
    "populate_star": ("star_row_counts", ("songplays", "users", "songs", "artists", "time_dim"), "floor"),
    "populate_star_overwrite": ("star_row_counts", ("songplays", "users", "songs", "artists", "time_dim"), "floor"),
    "rerun_populate_append": (
        "star_row_counts_after_two_fills",
        ("songplays", "users", "songs", "artists", "time_dim"),
        "floor",
    ),
    "write_dimension_layout": ("dimension_row_counts", ("users", "songs", "artists", "time_dim"), "floor"),
    "stream_hourly_play_counts": ("hourly_play_counts", (), "floor"),
    "stream_users_upsert": ("users_dimension", (), "floor"),
    "stream_songs_upsert": ("songs_dimension", (), "floor"),
    "stream_time_dimension": ("time_dimension", (), "floor"),
    "artist_colisten_components": ("colisten_components", ("songplays",), "floor"),
    "artist_weekly_retention": ("artist_week_retention", ("songplays",), "floor"),
    "cancelled_users": ("cancelled_listeners", (), "floor"),
    "validate_log_lines": ("rejected_log_lines", (), "floor"),
    "validate_song_files": ("rejected_song_files", (), "floor"),
    "stage_events_with_quarantine": ("staged_event_lines", (), "floor"),
    "stage_songs_with_quarantine": ("staged_song_files", (), "floor"),
    "stream_stage_events": ("staged_event_lines", (), "floor"),
    "resume_staging_load": ("staged_event_lines", (), "floor"),
    "flat_songplays": ("plays_with_all_attributes", ("songplays", "users", "songs", "artists", "time_dim"), "floor"),
    "stream_etl": ("plays_with_all_attributes", ("songplays", "users", "songs", "artists", "time_dim"), "staged"),
    "peak_concurrent_plays": ("most_plays_at_once", (), "floor"),
    "shared_accounts": ("accounts_in_several_sessions", (), "floor"),
    "next_song_counts": ("songs_played_next", (), "floor"),
    "listener_cohorts": ("listeners_by_first_week", (), "floor"),
    "artist_payouts": ("monthly_artist_income", ("songplays",), "floor"),
    "compact_staging_events": ("activity_rows", (), "floor"),
    "users_history": ("user_attribute_periods", (), "floor"),
    "late_arrival_report": ("log_file_arrivals", (), "floor"),
    "required_column_check": (
        "required_column_nulls",
        ("songplays", "users", "songs", "artists", "time_dim"),
        "floor",
    ),
}


@cache
def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in read_sql(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def compose(name: str, star_tables: tuple[str, ...] = (), hour_mode: str = "floor") -> str:
    """The SQL file ``name`` with the star tables it reads prepended as CTEs."""
    if not star_tables:
        return read_sql(name)
    builders = dict(STAR_SQL)
    if hour_mode == "shifted":
        builders.update(SHIFTED_STAR_SQL)
    if hour_mode == "staged":
        builders.update(STAGED_SQL)
        star_tables = (*STAGED_SQL, *star_tables)
    ctes = ",\n".join(f"{t} AS (\n{_body(builders[t])}\n)" for t in star_tables)
    body = _body(name)
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB SQL over the raw tables."""
    return {job: compose(*spec) for job, spec in JOB_SQL.items()}
