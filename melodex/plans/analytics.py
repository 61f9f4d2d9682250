"""Analytic queries over the star schema.

Each query takes star tables as DataFrames. Counts are always aggregated
before a dimension is attached, and every dimension join either uses a
side with a proven size bound or is left to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.functions.timeparts import epoch_day, hour_bucket
from melodex.operators.relational import top_k
from melodex.session import stored

HOURS_PER_MONTH_MAX = 31 * 24


def _month_range(year: int, month: int):
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(nxt_year), F.lit(nxt_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return lo, hi


def month_play_window(year: int, month: int, hour_mode: str = "floor") -> tuple[int, int]:
    """Epoch-ms range [lo, hi) holding every event whose start time falls in the month.

    Floor hours of a month come from events of that month. A shifted start
    time lies up to 31 days past the first of the following month, so those of
    month M come from the two months before it (a superset; the exact month
    filter still runs).
    Filtering raw events by this range lets Parquet skip other months.
    """
    import datetime as dt

    def ms(y: int, m: int) -> int:
        return int((dt.datetime(y, m, 1) - dt.datetime(1970, 1, 1)).total_seconds()) * 1000

    def shift(y: int, m: int, k: int) -> tuple[int, int]:
        i = y * 12 + (m - 1) + k
        return i // 12, i % 12 + 1

    if hour_mode == "floor":
        return ms(year, month), ms(*shift(year, month, 1))
    return ms(*shift(year, month, -2)), ms(year, month)


def filter_calendar_month(time: DataFrame, year: int, month: int) -> DataFrame:
    """Time rows of one calendar month."""
    return time.where((F.col("year") == year) & (F.col("month") == month))


def hourly_activity(songplays: DataFrame, time: DataFrame, year: int, month: int) -> DataFrame:
    """Fact rows per hour of one month, oldest hour first: (start_time, count_tm).

    ``time``'s year and month are parts of its own ``start_time``, so the
    month filter is also a ``start_time`` range on both sides: parquet row
    groups outside the month are skipped, and the time side holds at most
    744 rows, a fixed bound that makes its broadcast safe.
    """
    lo, hi = _month_range(year, month)
    in_month = (F.col("start_time") >= lo) & (F.col("start_time") < hi)
    hours = filter_calendar_month(time.where(in_month), year, month).select("start_time")
    facts = songplays.where(in_month).select("start_time")
    joined = facts.join(F.broadcast(hours), "start_time", "inner")
    counts = joined.groupBy("start_time").agg(F.count("start_time").alias("count_tm"))
    return counts.orderBy("start_time")


def join_counts_to_dimension(counts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Attach dimension rows to per-key counts; repeated dimension rows repeat the count."""
    return counts.join(dim, key, "inner")


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists: counts first, names attached, then the limit."""
    counts = songplays.groupBy("artist_id").agg(F.count("artist_id").alias("count_artist"))
    named = join_counts_to_dimension(counts, artists.select("artist_id", "name"), "artist_id")
    return top_k(named.select("artist_id", "name", "count_artist"), "count_artist", k, ["artist_id", "name"])


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs with titles, counted before titles are attached."""
    counts = songplays.groupBy("song_id").agg(F.count("song_id").alias("count_song"))
    named = join_counts_to_dimension(counts, songs.select("song_id", "title"), "song_id")
    return top_k(named.select("song_id", "title", "count_song"), "count_song", k, ["song_id", "title"])


def top_artists_per_month(songplays: DataFrame, places: int = 10) -> DataFrame:
    """Per calendar month, artists ranked by plays (1, 1, 3 ...), places up to ``places``, ties kept.

    Counts are aggregated first, so the ranking window sees one row per
    (month, artist), and the rank filter lets Spark cut each month's rows
    to its top places before the window shuffle.
    """
    counts = (
        songplays.groupBy(
            F.year("start_time").cast("int").alias("year"),
            F.month("start_time").cast("int").alias("month"),
            "artist_id",
        )
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc())
    ranked = counts.withColumn("place", F.rank().over(w).cast("int"))
    return ranked.where(F.col("place") <= places)


def plays_per_weekday_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per (weekday Sunday 0, hour), from the time rows they join."""
    per_hour = songplays.groupBy("start_time").agg(F.count(F.lit(1)).alias("n"))
    joined = per_hour.join(time.select("start_time", "weekday", "hour"), "start_time")
    return joined.groupBy("weekday", "hour").agg(F.sum("n").cast("bigint").alias("plays"))


def daily_active_users(songplays: DataFrame) -> DataFrame:
    """Distinct listeners and fact rows per UTC calendar day."""
    return songplays.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def plays_by_level_month(songplays: DataFrame) -> DataFrame:
    """Fact rows per (year, month, level); NULL level is its own group."""
    return songplays.groupBy(
        F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
        "level",
    ).agg(F.count(F.lit(1)).alias("plays"))


def user_play_counts(songplays: DataFrame) -> DataFrame:
    """Per user: plays, distinct songs, distinct sessions, first and last play hour."""
    return songplays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def artist_listener_counts(songplays: DataFrame) -> DataFrame:
    """Per artist in the fact table: distinct listeners and fact rows."""
    return songplays.groupBy("artist_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def approx_listeners_per_artist(songplays: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per artist (mergeable, one pass).

    A sketch takes a few bytes per listener until it is full, so the many
    artists with few listeners need hardly any memory. Its relative standard
    error is 1.04 / sqrt(2 ** ``log2_buckets``), 0.8% by default. Repeated rows change nothing.
    """
    return songplays.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("double").alias("listeners")
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per UTC day, any page.

    The default error of one standard deviation keeps every day of a long log within 2%.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(epoch_day("ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def approx_play_length_percentiles(events: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate median and 95th percentile of played length per level."""
    plays = events.where((F.col("page") == "NextSong") & F.col("length").isNotNull())
    q = F.percentile_approx(F.col("length").cast("double"), [0.5, 0.95], accuracy)
    return plays.groupBy("level").agg(q.alias("q")).select(
        "level", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def heavy_hitter_songs(songplays: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Songs holding at least ``threshold`` of all fact rows, with their share.

    Facts are counted per song once; the total is the sum of those counts.
    """
    counts = stored(songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")), "song_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    share = (F.col("n") / F.lit(float(max(total, 1)))).alias("share")
    return counts.select("song_id", share).where(F.col("share") >= threshold)


def sample_plays(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible sample of song plays from Parquet files: each row kept independently.

    A row is chosen by its place, the file's name and its number in the file,
    so the sample does not depend on how Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    chosen = F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000)
    return events.where((F.col("page") == "NextSong") & chosen)


def hourly_play_counts(events: DataFrame) -> DataFrame:
    """All plays (anonymous, unmatched and repeated ones too) per floored UTC hour."""
    plays = events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    return plays.groupBy(hour_bucket("ts").alias("start_time")).agg(F.count(F.lit(1)).alias("plays"))


def week_start(t: Column) -> Column:
    """Monday of the ISO week of a TIMESTAMP_NTZ, as a date (no time zone involved)."""
    day = F.to_date(t)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def artist_weekly_retention(songplays: DataFrame) -> DataFrame:
    """Per artist and ISO week: listeners, and how many of them play the artist again the next week.

    Activity is reduced to distinct (artist, user, week) first; the next-week
    check is an equi-join on all three, so a popular artist's listeners are
    spread over the join by user.
    """
    active = songplays.select("artist_id", "user_id", week_start(F.col("start_time")).alias("week_start")).distinct()
    following = active.select("artist_id", "user_id", F.date_sub("week_start", 7).alias("week_start")).withColumn(
        "_back", F.lit(True)
    )
    joined = active.join(following, ["artist_id", "user_id", "week_start"], "left")
    return joined.groupBy("artist_id", "week_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("_back").alias("retained")
    )


def artist_retention_by_week(listens: DataFrame) -> DataFrame:
    """Share of an artist's listeners in one ISO week who play the artist again the next week.

    ``listens`` are plays matched to songs (artist_id, user_id, ts). Weeks of
    one listener are compared in order, so activity is shuffled once for it.
    """
    monday = F.date_trunc("week", epoch_day("ts")).cast("date")
    active = listens.select("artist_id", "user_id", monday.alias("week_start")).distinct()
    following = F.lead("week_start").over(Window.partitionBy("artist_id", "user_id").orderBy("week_start"))
    back = active.withColumn("back", F.coalesce(following == F.date_add("week_start", 7), F.lit(False)))
    counts = back.groupBy("artist_id", "week_start").agg(F.count(F.lit(1)).alias("listeners"), F.count_if("back").alias("returned"))
    return counts.withColumn("share", F.col("returned") / F.col("listeners"))
