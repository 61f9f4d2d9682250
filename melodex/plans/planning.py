"""Reports for planning: listener cohorts, payouts to artists and the plays to expect next week."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.functions.timeparts import MS_PER_HOUR, epoch, epoch_day, hour_number
from melodex.operators.relational import filter_not_null
from melodex.plans.star import filter_plays

HOURS_PER_WEEK = 168


def listener_cohorts(events: DataFrame) -> DataFrame:
    """Users grouped by the week of their first play, and how many of each group play in every later week.

    Weeks begin on Monday (UTC). Weeks in which nobody of a group plays give no row.
    """
    plays = filter_not_null(filter_plays(events), ["user_id", "ts"])
    active = plays.select("user_id", F.trunc(epoch_day("ts"), "week").alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    weeks = active.join(first, "user_id").groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("listeners"))
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_size", "listeners", (F.col("listeners") / F.col("cohort_size")).alias("share")
    )


def artist_payouts(songplays: DataFrame) -> DataFrame:
    """Each month's income divided among artists by what every paying listener played.

    A listener with paid plays brings in one unit a month, divided equally
    among these plays, so nobody's heavy listening takes from what others play.
    """
    month = [F.year("start_time").alias("year"), F.month("start_time").alias("month")]
    paid = songplays.where("level = 'paid'")
    played = paid.groupBy(*month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    totals = played.groupBy("year", "month", "user_id").agg(F.sum("plays").alias("all_plays"))
    parts = played.join(totals, ["year", "month", "user_id"])
    return parts.groupBy("year", "month", "artist_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum(F.col("plays") / F.col("all_plays")).alias("payout")
    )


def _mean(weeks: Sequence[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(w) for w in weeks]) / len(weeks)


def forecast_hourly_plays(
    events: DataFrame, first_ms: int, averaged: Sequence[int] = (1, 2, 3, 4, 6, 8), tested_weeks: int = 3
) -> DataFrame:
    """Plays to expect in every hour of the week that begins at ``first_ms``, beside those that really fell in it.

    The forecast is the mean of the same hour in the weeks before. How many
    weeks it averages is decided by the squared error that each choice of
    ``averaged`` would have had in the last ``tested_weeks`` weeks. Only plays
    before ``first_ms`` count for it.
    """
    first = first_ms // MS_PER_HOUR
    from_first = hour_number("ts") - first
    slot = F.pmod(from_first, F.lit(HOURS_PER_WEEK))
    # Weeks count back from the one to forecast, which is week 0.
    week = ((slot - from_first) / HOURS_PER_WEEK).cast("bigint")
    weeks = [f"week_{i}" for i in range(max(averaged) + tested_weeks + 1)]
    plays = filter_not_null(filter_plays(events), ["ts"]).select(slot.alias("slot"), week.alias("week"))
    counts = plays.groupBy("slot").agg(*[F.count_if(F.col("week") == i).alias(w) for i, w in enumerate(weeks)])
    slots = events.sparkSession.range(HOURS_PER_WEEK).withColumnRenamed("id", "slot")
    table = slots.join(counts, "slot", "left").fillna(0)

    def error(n: int) -> Column:
        tested = range(1, tested_weeks + 1)
        return F.sum(reduce(lambda a, b: a + b, [F.pow(F.col(weeks[t]) - _mean(weeks[t + 1 : t + 1 + n]), F.lit(2)) for t in tested]))

    errors = table.agg(*[error(n).alias(str(n)) for n in averaged]).first().asDict()
    best = min(averaged, key=lambda n: errors[str(n)])
    start = F.timestamp_add("HOUR", F.col("slot") + first, epoch())
    return table.select(start.alias("start_time"), F.col(weeks[0]).alias("plays"), _mean(weeks[1 : best + 1]).alias("forecast"))
