"""Time functions: flooring, the shifted hour, calendar parts, time-zone independence."""

import datetime as dt

from pyspark.sql import functions as F

from melodex.functions.timeparts import (
    add_time_units,
    calendar_parts,
    epoch_day,
    epoch_ms_to_timestamp,
    hour_bucket,
    hour_bucket_shifted,
    shift_hour,
    years_since_epoch,
)
from melodex.plans.analytics import month_play_window


def ms(*args):
    return int((dt.datetime(*args) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_hour_bucket_floors_toward_the_past(spark):
    df = spark.createDataFrame([(ms(2018, 11, 1, 21, 5, 7),), (-1,), (-3_600_000,), (0,)], "ts long")
    got = [r[0] for r in df.select(hour_bucket("ts")).collect()]
    assert got == [
        dt.datetime(2018, 11, 1, 21),
        dt.datetime(1969, 12, 31, 23),
        dt.datetime(1969, 12, 31, 23),
        dt.datetime(1970, 1, 1, 0),
    ]


def test_shifted_hour_examples(spark):
    rows = [
        (ms(2018, 11, 1, 21, 5), dt.datetime(2018, 12, 2, 21)),
        (ms(2018, 11, 30, 23, 59), dt.datetime(2018, 12, 31, 23)),
        (ms(2019, 1, 31, 5, 0), dt.datetime(2019, 3, 4, 5)),
        (ms(2019, 2, 3, 5, 0), dt.datetime(2019, 3, 4, 5)),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts long")
    got = [r[0] for r in df.select(hour_bucket_shifted("ts")).collect()]
    assert got == [r[1] for r in rows]


def test_calendar_parts_iso_week_and_sunday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5),), (dt.datetime(2025, 3, 2, 0),)], "t timestamp_ntz")
    got = [tuple(r) for r in df.select(*calendar_parts(F.col("t"))).collect()]
    # 2018-12-31 is a Monday in ISO week 1; 2025-03-02 is a Sunday.
    assert got == [(5, 31, 1, 12, 2018, 1), (0, 2, 9, 3, 2025, 0)]


def test_results_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([(ms(2025, 3, 9, 9, 30),), (ms(2025, 11, 2, 8, 59),), (-5,)], "ts long")
    expr = [hour_bucket("ts"), shift_hour(hour_bucket("ts")), epoch_day("ts")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(*expr, *calendar_parts(hour_bucket("ts"))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][2][2] == dt.date(1969, 12, 31)


def test_timestamps_from_milliseconds_and_added_units(spark):
    df = spark.createDataFrame([(ms(2024, 2, 29, 10, 0, 1), 1)], "ts long, n int")
    t = epoch_ms_to_timestamp("ts")
    row = df.select(t, add_time_units("YEAR", "n", t), add_time_units("HOUR", "n", t), years_since_epoch(t)).first()
    assert tuple(row) == (dt.datetime(2024, 2, 29, 10, 0, 1), dt.datetime(2025, 2, 28, 10, 0, 1), dt.datetime(2024, 2, 29, 11, 0, 1), 54)


def test_month_window_holds_every_event_that_shifts_into_the_month(spark):
    hours = spark.createDataFrame([(ms(2025, 1, 1) + h * 3_600_000,) for h in range(24 * 150)], "ts long")
    low, high = month_play_window(2025, 5, "shifted")
    into = hours.where((F.year(hour_bucket_shifted("ts")) == 2025) & (F.month(hour_bucket_shifted("ts")) == 5))
    assert into.count() > 0 and into.where((F.col("ts") < low) | (F.col("ts") >= high)).count() == 0
