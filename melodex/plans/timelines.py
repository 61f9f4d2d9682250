"""What runs or holds over stretches of time: concurrent plays and the history of users' attributes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.functions.timeparts import MS_PER_HOUR, epoch_day, hour_bucket
from melodex.operators.relational import filter_not_null, with_neighbour
from melodex.plans.star import filter_plays


def play_spans(events: DataFrame) -> DataFrame:
    """Each play once, with the epoch milliseconds at which it runs: ``begin`` up to ``end``, without it.

    A play sounds until ``ts`` plus its exact length. A fraction of a
    millisecond counts as a whole one, since it is running when that begins.
    """
    plays = filter_not_null(filter_plays(events), ["ts"]).where("length > 0")
    once = plays.select("user_id", "session_id", "item_in_session", "ts", "length").distinct()
    return once.select("*", F.col("ts").alias("begin"), (F.col("ts") + F.ceil(F.col("length") * 1000).cast("bigint")).alias("end"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC hour the largest number of plays running at one moment, and the first millisecond with that many.

    Plays are cut at full hours, so every hour can be swept on its own: a part
    counts from its begin to its end, and parts of earlier plays begin with
    the hour. Steps are summed per millisecond before the sweep; an hour thus
    never holds more than its 3.6 million milliseconds, however many plays.
    """
    hour = F.lit(MS_PER_HOUR)
    first = F.col("begin") - F.pmod("begin", hour)
    parts = play_spans(events).select("begin", "end", F.explode(F.sequence(first, F.col("end") - 1, hour)).alias("hour"))
    steps = F.array(
        F.struct(F.greatest("begin", "hour").alias("ms"), F.lit(1).alias("step")),
        # The end of the hour itself belongs to the next one.
        F.struct(F.when(F.col("end") < F.col("hour") + hour, F.col("end")).alias("ms"), F.lit(-1).alias("step")),
    )
    changes = parts.select("hour", F.inline(steps)).where("ms is not null").groupBy("hour", "ms").agg(F.sum("step").alias("step"))
    running = changes.withColumn("running", F.sum("step").over(Window.partitionBy("hour").orderBy("ms")))
    peaks = running.groupBy("hour").agg(F.max("running").alias("peak"), F.min(F.struct(-F.col("running"), "ms")).alias("first"))
    return peaks.select(hour_bucket("hour").alias("start_time"), "peak", F.col("first.ms").alias("peak_ts"))


def users_history(events: DataFrame) -> DataFrame:
    """Every state of a user's attributes with the time it was valid, from the user's plays.

    A state holds from the first play that shows it (``valid_from``) to the
    first one that shows another (``valid_to``, NULL for the latest state).
    Play times with several states at once are left out. Users are worked on
    day by day, so the time line of one with very many plays is never sorted
    in one task.
    """
    state = F.struct("first_name", "last_name", "gender", "level")
    plays = filter_not_null(filter_plays(events), ["user_id", "ts"])
    moments = plays.groupBy("user_id", "ts").agg(F.min(state).alias("state"), F.max(state).alias("other"))
    clear = moments.where(F.col("state").eqNullSafe(F.col("other"))).select("user_id", "ts", "state", epoch_day("ts").alias("day"))
    before = with_neighbour(clear, "user_id", "day", "ts", "state", "before")
    changes = before.where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    periods = with_neighbour(changes, "user_id", "day", "ts", "ts", "valid_to", following=True)
    return periods.select("user_id", "state.*", F.col("ts").alias("valid_from"), "valid_to")


def _running(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Add up ``step`` per moment ``at`` and give how many run from then on (``running``) and did before (``earlier``)."""
    changes = steps.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
    counted = changes.withColumn("running", F.sum("step").over(Window.partitionBy(*keys).orderBy("at")))
    return counted.withColumn("earlier", F.col("running") - F.col("step"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users who play songs in two or more sessions at the same time.

    A session is playing while at least one of its plays runs, each up to its
    exact length. Returns the first millisecond with two such sessions, the
    seconds with two or more, and the most at one moment. Plays are cut at
    full hours and users are swept hour by hour, so a very busy account is
    spread over many tasks.
    """
    plays = filter_not_null(filter_plays(events), ["user_id", "session_id", "ts"]).where("length > 0")
    spans = plays.select("user_id", "session_id", "ts", "length").distinct()
    hour = F.lit(MS_PER_HOUR)
    last = F.col("ts") + F.ceil(F.col("length") * 1000).cast("bigint") - 1
    hours = F.sequence(F.col("ts") - F.pmod("ts", hour), last, hour)
    # Moments are hundred-thousandths of a second since the start of their hour, as exact as play lengths.
    begin = (F.col("ts") - F.col("hour")) * 100
    end = begin + (F.col("length") * 100_000).cast("bigint")
    steps = F.array(
        F.struct(F.greatest(begin, F.lit(0)).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least(end, hour * 100).alias("at"), F.lit(-1).alias("step")),
    )
    parts = spans.select("*", F.explode(hours).alias("hour")).select("user_id", "session_id", "hour", F.inline(steps))
    of_session = _running(parts, ["user_id", "hour", "session_id"])
    turns = of_session.withColumn("step", (F.col("running") > 0).cast("int") - (F.col("earlier") > 0).cast("int"))
    sessions = _running(turns.where("step <> 0"), ["user_id", "hour"])
    until = F.lead("at").over(Window.partitionBy("user_id", "hour").orderBy("at"))
    shared = sessions.withColumn("until", until).where("running >= 2")
    seconds = F.sum(F.col("until") - F.col("at")).cast("decimal(18,0)") * F.lit(Decimal("0.00001"))
    return shared.groupBy("user_id").agg(
        F.min(F.col("hour") + F.floor(F.col("at") / 100)).alias("first_ts"),
        seconds.cast("decimal(18,5)").alias("shared_seconds"),
        F.max("running").alias("max_sessions"),
    )


def next_song_counts(events: DataFrame, stretch: int = 1000) -> DataFrame:
    """How often each song was played right after another within a session, and its share of all that followed.

    Plays follow each other by ``item_in_session``. An item that several rows
    give different songs is left out. Sessions are worked on in stretches of
    ``stretch`` items, so one with very many plays is never sorted in one task.
    """
    item = ["session_id", "item_in_session"]
    song = F.struct("artist", "song")
    plays = filter_not_null(filter_plays(events), [*item, "artist", "song"])
    items = plays.groupBy(*item).agg(F.min(song).alias("played"), F.max(song).alias("other")).where("played = other")
    stretches = items.select(*item, "played", F.floor(F.col("item_in_session") / stretch).alias("stretch"))
    followed = with_neighbour(stretches, "session_id", "stretch", "item_in_session", "played", "next", following=True)
    steps = followed.where("next is not null").groupBy("played", "next").agg(F.count(F.lit(1)).alias("times"))
    left = steps.groupBy("played").agg(F.sum("times").alias("all_times"))
    return steps.join(left, "played").select(
        "played.artist",
        "played.song",
        F.col("next.artist").alias("next_artist"),
        F.col("next.song").alias("next_song"),
        "times",
        (F.col("times") / F.col("all_times")).alias("share"),
    )
