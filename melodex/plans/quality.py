"""Data-quality reports over the raw inputs and the star tables.

They explain where the star schema's quirks come from: repeated
deliveries, song versions and ties, artists with several spellings,
plays that match no song record, fact rows without dimension rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.functions.jsonvalues import is_blank
from melodex.functions.timeparts import calendar_parts, epoch_day, hour_bucket, shift_hour
from melodex.operators.relational import audit_primary_key, filter_not_null, null_counts
from melodex.plans.star import PLAY_PAGE, latest_song_records, match_plays_to_songs, matchable_plays, matchable_songs
from melodex.schemas import FACT_TUPLE, STAGING_EVENTS, STAR_TABLES
from melodex.session import stored
from melodex.sources import jsonload

MATCH_KEYS = ("artist", "song", "length")


def latest_song_versions(songs: DataFrame) -> DataFrame:
    """All ten columns of every record at its song's largest version, ties and repeats kept."""
    return latest_song_records(songs).select(*songs.columns)


def matched_play_pairs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every (play, song record) pair with equal artist, title and exact duration."""
    plays = matchable_plays(events).select(
        "artist", "song", "length", "ts", "user_id", "session_id", "item_in_session", "level"
    )
    catalog = matchable_songs(songs).select("artist_name", "title", "duration", "song_id", "artist_id", "num_songs")
    pairs = match_plays_to_songs(plays, catalog)
    return pairs.select("ts", "user_id", "session_id", "item_in_session", "level", "song_id", "artist_id", "num_songs")


def epoch_time_parts(events: DataFrame) -> DataFrame:
    """Each distinct non-NULL event time with its floored hour, shifted hour and calendar parts."""
    ts = events.where(F.col("ts").isNotNull()).select("ts").distinct()
    hours = ts.withColumn("start_time", hour_bucket("ts"))
    return hours.select(
        "ts", "start_time", shift_hour(F.col("start_time")).alias("shifted_time"), *calendar_parts(F.col("start_time"))
    )


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reported (artist, song, length) of plays that match no song record, with play counts."""
    plays = matchable_plays(events).select(*MATCH_KEYS)
    catalog = matchable_songs(songs).select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length")
    ).distinct()
    # Counted first, so that a song with very many plays is one row in the join.
    counts = plays.groupBy(*MATCH_KEYS).agg(F.count(F.lit(1)).alias("plays"))
    return counts.join(catalog, [counts[k] == catalog[k] for k in MATCH_KEYS], "left_anti")


def _fold(c):
    return F.lower(F.trim(c))


def near_miss_plays(events: DataFrame, songs: DataFrame, tolerance: str = "0.00001") -> DataFrame:
    """Unmatched plays that match a record once case, outer spaces and the last decimal are ignored."""
    gaps = unmatched_plays(events, songs).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull()
    )
    keyed = gaps.withColumn("_a", _fold(F.col("artist"))).withColumn("_t", _fold(F.col("song")))
    catalog = (
        matchable_songs(songs)
        .where(F.col("duration").isNotNull())
        .select(
            _fold(F.col("artist_name")).alias("_a"),
            _fold(F.col("title")).alias("_t"),
            F.col("duration"),
            F.col("song_id"),
        )
        .distinct()
    )
    near = keyed.join(catalog, ["_a", "_t"]).where(
        F.abs(F.col("duration") - F.col("length")) <= F.lit(tolerance).cast("decimal(9,5)")
    )
    return near.groupBy(*MATCH_KEYS).agg(
        F.max("plays").alias("plays"), F.count_distinct("song_id").alias("songs")
    )


def fact_orphans(songplays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows whose song or artist has no dimension row: missing is 'song', 'artist' or 'both'."""
    song_keys = songs.select("song_id").distinct().withColumn("_has_song", F.lit(True))
    artist_keys = artists.select("artist_id").distinct().withColumn("_has_artist", F.lit(True))
    joined = songplays.select("songplay_id", "song_id", "artist_id").join(song_keys, "song_id", "left").join(
        artist_keys, "artist_id", "left"
    )
    no_song = F.col("_has_song").isNull()
    no_artist = F.col("_has_artist").isNull()
    missing = F.when(no_song & no_artist, "both").when(no_song, "song").otherwise("artist")
    return joined.where(no_song | no_artist).select("songplay_id", "song_id", "artist_id", missing.alias("missing"))


def time_coverage_check(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Hours present in only one of the fact table and the time dimension."""
    fact_hours = songplays.select("start_time").distinct().withColumn("_fact", F.lit(True))
    time_hours = time.select("start_time").distinct().withColumn("_time", F.lit(True))
    both = fact_hours.join(time_hours, "start_time", "full_outer")
    side = F.when(F.col("_time").isNull(), "fact_only").otherwise("time_only")
    return both.where(F.col("_fact").isNull() | F.col("_time").isNull()).select("start_time", side.alias("side"))


def level_changes(events: DataFrame) -> DataFrame:
    """Moments a user's level differs from the level at their previous unambiguous event time.

    Each user's timeline is cut into UTC days. The previous level inside a
    day comes from a window over (user, day); for a day's first event it is
    the last level of the user's latest earlier day, from a window over one
    summary row per (user, day). No window ever holds a whole user, so a
    user with a large share of all events does not land in one task.
    """
    rows = filter_not_null(events, ["user_id", "ts", "level"]).select("user_id", "ts", "level")
    per_ts = rows.groupBy("user_id", "ts").agg(
        F.min("level").alias("level"), F.count_distinct("level").alias("_levels")
    )
    clean = per_ts.where(F.col("_levels") == 1).drop("_levels").withColumn("_day", epoch_day("ts"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("ts")
    stepped = clean.withColumn("_prev", F.lag("level").over(in_day))
    day_last = clean.groupBy("user_id", "_day").agg(F.max_by("level", "ts").alias("_last"))
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = day_last.select("user_id", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = stepped.join(carried, ["user_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.where(prev.isNotNull() & (prev != F.col("level"))).select(
        "user_id", "ts", prev.alias("from_level"), F.col("level").alias("to_level")
    )


def song_version_history(songs: DataFrame) -> DataFrame:
    """Per song: records, distinct versions, top version and distinct rows at the top version."""
    rows = songs.where(F.col("song_id").isNotNull())
    summary = rows.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("num_songs").alias("versions"),
        F.max("num_songs").alias("top_version"),
    )
    tops = summary.select("song_id", F.col("top_version").alias("num_songs")).where(F.col("num_songs").isNotNull())
    top_rows = rows.join(tops, ["song_id", "num_songs"], "left_semi").distinct().groupBy("song_id").agg(
        F.count(F.lit(1)).alias("top_rows")
    )
    return summary.join(top_rows, "song_id", "left").select(
        "song_id", "records", "versions", "top_version", F.coalesce("top_rows", F.lit(0)).cast("bigint").alias("top_rows")
    )


def artist_name_variants(songs: DataFrame) -> DataFrame:
    """Artist ids with several names or locations (NULL and empty location count as values)."""
    rows = songs.where(F.col("artist_id").isNotNull())
    locations = F.count_distinct("artist_location") + F.max(F.col("artist_location").isNull().cast("int"))
    summary = rows.groupBy("artist_id").agg(
        F.count_distinct("artist_name").alias("names"),
        locations.cast("bigint").alias("locations"),
        F.count(F.lit(1)).alias("records"),
    )
    return summary.where((F.col("names") >= 2) | (F.col("locations") >= 2))


def repeated_log_rows(events: DataFrame) -> DataFrame:
    """Activity rows delivered more than once (all columns equal), with their copy count."""
    counted = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "session_id", "item_in_session", "ts", "user_id", "page", "copies"
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per session (exact repeated rows counted once): user, events, plays, songs and time range."""
    rows = events.where(F.col("session_id").isNotNull()).distinct()
    is_play = F.col("page") == "NextSong"
    return rows.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("artist")), F.when(is_play, F.col("song"))).alias("songs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def audit_star_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared key values held by two or more rows of a star table, keys rendered as text."""
    parts = []
    for spec in STAR_TABLES:
        key = spec.key[0]
        text = F.col(key).cast("string")
        dup = audit_primary_key(tables[spec.name].select(text.alias("key_value")), ["key_value"])
        parts.append(dup.select(F.lit(spec.name).alias("table_name"), "key_value", "holders"))
    return reduce(DataFrame.unionByName, parts)


def required_column_check(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column of the five star tables."""
    parts = []
    for spec in STAR_TABLES:
        counts = null_counts(tables[spec.name], list(spec.required))
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), "column_name", "null_count"))
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(staged_with_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per log file: lines, parsed rows, rows whose event day precedes the file's day, and the worst lag.

    ``staged_with_files`` holds the parsed staging rows with their ``file``;
    ``lines`` is the raw line table (blank lines included).
    """
    file_date = F.try_to_date(F.regexp_extract(F.col("file"), r"(\d{4}-\d{2}-\d{2})-events", 1))
    totals = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    day = epoch_day("ts")
    parsed = staged_with_files.withColumn("_file_date", file_date).groupBy("file", "_file_date").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(F.col("ts").isNotNull() & (day < F.col("_file_date"))).alias("late"),
        F.max(F.when(F.col("ts").isNotNull() & (day < F.col("_file_date")), F.datediff(F.col("_file_date"), day))).alias(
            "max_late_days"
        ),
    )
    joined = totals.join(parsed.drop("_file_date"), "file", "left")
    return joined.select(
        "file",
        file_date.alias("file_date"),
        "lines",
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        F.col("max_late_days").cast("int").alias("max_late_days"),
    )


CANCEL_PAGE = "Cancellation Confirmation"


def cancelled_users(events: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, at which level, and their activity before it.

    cancelled_at is the first confirmation's ``ts``; level is the smallest
    level on rows at that time; plays_before counts play rows (repeats too)
    and sessions_before distinct sessions of rows logged strictly earlier.
    """
    rows = filter_not_null(events, ["user_id", "ts"])
    first = rows.where(F.col("page") == CANCEL_PAGE).groupBy("user_id").agg(F.min("ts").alias("cancelled_at"))
    earlier = F.col("ts") < F.col("cancelled_at")
    return (
        rows.join(first, "user_id")
        .groupBy("user_id", "cancelled_at")
        .agg(
            F.min(F.when(F.col("ts") == F.col("cancelled_at"), F.col("level"))).alias("level"),
            F.count_if(earlier & (F.col("page") == "NextSong")).alias("plays_before"),
            F.count_distinct(F.when(earlier, F.col("session_id"))).alias("sessions_before"),
        )
    )


def session_lengths(sessions: DataFrame) -> DataFrame:
    """How many listening sessions have each length, in plays and in whole minutes.

    ``sessions`` are rows of ``session_summary``. Sessions without any time
    count for plays only.
    """
    minutes = F.floor((F.col("last_ts") - F.col("first_ts")) / 60_000)
    lengths = sessions.select(
        F.stack(F.lit(2), F.lit("plays"), F.col("plays").cast("long"), F.lit("minutes"), minutes).alias("measure", "length")
    )
    counts = lengths.where("length is not null").groupBy("measure", "length").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per length that occurs, so the total is over few rows.
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy("measure")))


def trace_log_lines(lines: DataFrame, files: DataFrame, event_paths: list[str], song_paths: list[str]) -> DataFrame:
    """How many lines of each log file reach the fact table, and where the load loses the others.

    Every line has the first fate that applies: ``blank``, ``rejected`` (the
    load can't read it), ``other_page`` (no song play), ``no_time_or_user``,
    ``no_song`` (matches no song record) or ``songplay``. For the last one,
    ``songplays`` counts the different facts that the lines lead to.
    """
    text = lines.select("file", "line")
    parsed = stored(jsonload.extract(text, "line", event_paths, STAGING_EVENTS).drop("line"), "traced_lines")
    records = matchable_songs(jsonload.stage_songs(files, song_paths, strict=False))
    songs = stored(records.select("artist_name", "title", "duration", "song_id", "artist_id").distinct(), "traced_songs")
    named = songs.select(F.col("artist_name").alias("artist"), "title", "duration").distinct()
    match = [parsed["artist"] == named["artist"], parsed["song"] == named["title"], parsed["length"] == named["duration"]]
    fate = (
        F.when(F.col("_reason").isNotNull(), "rejected")
        .when(~F.col("page").eqNullSafe(F.lit(PLAY_PAGE)), "other_page")
        .when(F.col("ts").isNull() | F.col("user_id").isNull(), "no_time_or_user")
        .when(F.col("title").isNull(), "no_song")
        .otherwise("songplay")
    )
    fates = parsed.join(named, match, "left").groupBy("file", fate.alias("fate")).agg(F.count(F.lit(1)).alias("lines"))
    blank = text.where(is_blank(F.col("line"))).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    pairs = match_plays_to_songs(matchable_plays(parsed.where("_reason is null")), songs)
    facts = pairs.select("file", hour_bucket("ts").alias("start_time"), *FACT_TUPLE[1:]).distinct()
    reached = facts.groupBy("file").agg(F.count(F.lit(1)).alias("songplays")).withColumn("fate", F.lit("songplay"))
    return (
        fates.unionByName(blank.withColumn("fate", F.lit("blank")))
        .join(reached, ["file", "fate"], "left")
        .select("file", "fate", "lines", F.coalesce("songplays", F.lit(0)).alias("songplays"))
    )
