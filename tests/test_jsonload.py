"""JSON staging loads: conversion rules, rejections, quarantine and a JSON round trip."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from melodex.plans.warehouse import Warehouse
from melodex.schemas import STAGING_EVENTS, STAGING_SONGS
from melodex.sources import jsonload

EVENT_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]
EVENT_PATHS = [f"$['{k}']" for k in EVENT_KEYS]
SONG_PATHS = [f"$['{f.name}']" for f in STAGING_SONGS.fields]


def lines_df(spark, lines):
    return spark.createDataFrame([("f-2025-03-01-events-000.json", i, t) for i, t in enumerate(lines)],
                                 "file string, line_no int, line string")


def test_value_conversions(spark):
    lines = [
        '{"artist": 5, "itemInSession": "3", "ts": 1.74E12, "registration": 1740000000000.0, "userId": "",'
        ' "length": 123.456785, "status": " 200 ", "sessionId": null, "song": "caf\\u00e9", "extra": [1]}',
        '{"length": -123.456785, "ts": "1.740998774255E+12", "SessionId": 4}',
    ]
    rows = jsonload.stage_events(lines_df(spark, lines), EVENT_PATHS).collect()
    a, b = rows
    assert a.artist == "5" and a.item_in_session == 3 and a.ts == 1_740_000_000_000
    assert a.registration == 1_740_000_000_000 and a.user_id is None and a.status == 200
    assert a.length == Decimal("123.45679") and a.session_id is None and a.song == "café"
    assert b.length == Decimal("-123.45679") and b.ts == 1_740_998_774_255 and b.session_id is None


@pytest.mark.parametrize(
    "line, reason, column",
    [
        ('{"artist": "a", "ts": 1', "malformed", None),  # truncated
        ('{"a": 1}{"b": 2}', "malformed", None),  # two objects on one line
        ('{"a": 1} trailing', "malformed", None),
        ("[1, 2]", "malformed", None),
        ('"text"', "malformed", None),
        ('{"itemInSession": 3.5}', "bad_value", "item_in_session"),
        ('{"status": "abc"}', "bad_value", "status"),
        ('{"length": 123456.7}', "bad_value", "length"),
        ('{"artist": {"name": "x"}, "status": "abc"}', "bad_value", "artist"),
        ('{"userId": true}', "bad_value", "user_id"),
        ('{"userId": 99999999999}', "bad_value", "user_id"),
    ],
)
def test_rejections(spark, line, reason, column):
    got = jsonload.validate_log_lines(lines_df(spark, [line]), EVENT_PATHS).collect()
    assert [(r.reason, r.bad_column) for r in got] == [(reason, column)]


def test_blank_lines_are_skipped_and_good_lines_pass(spark):
    df = lines_df(spark, ["", "   \t", '{"page": "Home"}'])
    assert jsonload.validate_log_lines(df, EVENT_PATHS).count() == 0
    assert jsonload.stage_events(df, EVENT_PATHS).count() == 1


def test_wrong_path_count_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        jsonload.stage_events(lines_df(spark, ["{}"]), EVENT_PATHS[:-1])


def test_strict_load_fails_and_appends_nothing(spark):
    wh = Warehouse.fresh(spark, "jsontest")
    good = lines_df(spark, ['{"page": "Home"}'])
    wh.append(jsonload.stage_events(good, EVENT_PATHS), "staging_events")
    bad = lines_df(spark, ['{"page": "Home"}', '{"page": "Home", "status": "abc"}'])
    with pytest.raises(Exception, match="bad input document"):
        wh.append(jsonload.stage_events(bad, EVENT_PATHS), "staging_events")
    assert wh.read("staging_events").count() == 1


def test_quarantine_splits_good_and_bad(spark):
    df = lines_df(spark, ['{"page": "Home"}', "{broken", "", '{"ts": "x"}', '{"page": "Home"}'])
    good, bad = jsonload.stage_events_with_quarantine(df, EVENT_PATHS)
    assert good.count() == 2
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(1, "malformed"), (3, "bad_value")]


def test_song_files_pretty_printed_and_strings(spark):
    body = '{\n  "num_songs": 2,\n  "artist_id": "AR1",\n  "duration": "39.08903",\n  "year": "0",\n  "track_id": "T"\n}'
    df = spark.createDataFrame([("a/b/T1.json", body), ("a/b/T2.json", "  "), ("a/c/T3.json", '{"year": "unknown"}')],
                               "path string, body string")
    rows = jsonload.stage_songs(df.where(F.col("path") != "a/c/T3.json"), SONG_PATHS).collect()
    assert [(r.num_songs, r.artist_id, r.duration, r.year) for r in rows] == [(2, "AR1", Decimal("39.08903"), 0)]
    bad = jsonload.validate_song_files(df, SONG_PATHS).collect()
    assert [(r.path, r.reason, r.bad_column) for r in bad] == [("a/c/T3.json", "bad_value", "year")]


def test_json_round_trip_of_typed_rows(spark, sf0001):
    """Typed activity rows written as JSON lines load back unchanged."""
    typed = spark.read.parquet(f"{sf0001}/play_log.parquet")
    renamed = typed.select(*[F.col(f.name).alias(k) for f, k in zip(STAGING_EVENTS.fields, EVENT_KEYS)])
    as_lines = renamed.select(
        F.lit("x-2025-01-01-events-000.json").alias("file"),
        F.monotonically_increasing_id().cast("int").alias("line_no"),
        F.to_json(F.struct(*renamed.columns)).alias("line"),
    )
    loaded = jsonload.stage_events(as_lines, EVENT_PATHS)
    a = sorted(map(tuple, typed.collect()), key=repr)
    b = sorted(map(tuple, loaded.collect()), key=repr)
    assert a == b


def test_load_json_files_from_nested_folders(spark, tmp_path):
    songs = tmp_path / "song_data" / "A" / "B"
    songs.mkdir(parents=True)
    (songs / "TR1.json").write_text('{\n "num_songs": 1, "song_id": "SO1", "duration": 10.123456\n}')
    (tmp_path / "song_data" / "TR2.json").write_text('{"num_songs": 2, "song_id": "SO2", "year": 1999}')
    got = jsonload.load_json_by_paths(spark, str(tmp_path / "song_data"), SONG_PATHS, STAGING_SONGS, whole_file=True)
    assert sorted((r.song_id, r.num_songs, r.duration, r.year) for r in got.collect()) == [
        ("SO1", 1, Decimal("10.12346"), None),
        ("SO2", 2, None, 1999),
    ]
    logs = tmp_path / "log_data" / "2025" / "03"
    logs.mkdir(parents=True)
    (logs / "2025-03-01-events.json").write_text('{"page": "NextSong", "ts": 5}\n\n{"page": "Home"}\n')
    events = jsonload.load_json_by_paths(spark, str(tmp_path / "log_data"), EVENT_PATHS, STAGING_EVENTS, whole_file=False)
    assert sorted((r.page, r.ts) for r in events.collect()) == [("Home", None), ("NextSong", 5)]
    with pytest.raises(ValueError):
        jsonload.load_json_by_paths(spark, str(tmp_path / "log_data"), EVENT_PATHS[:3], STAGING_EVENTS, False)


def test_coerce_text_columns_to_schema(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("d", T.DecimalType(9, 5)),
                           T.StructField("s", T.StringType())])
    df = spark.createDataFrame([("3", "1.000005", "x"), ("", None, None), ("1.74E3", "-2.5", "")], "n string, d string, s string")
    got = [tuple(r) for r in jsonload.coerce_to_schema(df, schema).collect()]
    assert got == [(3, Decimal("1.00001"), "x"), (None, None, None), (1740, Decimal("-2.50000"), "")]
    bad = spark.createDataFrame([("3.5", "1", "x")], "n string, d string, s string")
    with pytest.raises(Exception, match="value does not convert in column n"):
        jsonload.coerce_to_schema(bad, schema).collect()
    assert jsonload.coerce_to_schema(bad, schema, strict=False).first().n is None


def test_numbers_in_text_columns_keep_their_spelling(spark):
    digits = "9" * 44
    # Made up: numbers beside strings that hold digits, escaped quotes and backslashes.
    lines = [
        '{"artist": 1.50, "song":1E2,"auth" : -0.0 , "level": %s, "method": "GET 1.50, 2", "itemInSession": 3, "extra": [1.0, {"a": 2.50}]}' % digits,
        '{"userAgent": "\\\\\\" 1.0: 2.0, \\\\", "artist": 7.00, "location": "7.00", "gender": true, "firstName": null}',
    ]
    a, b = jsonload.stage_events(lines_df(spark, lines), EVENT_PATHS).orderBy("method").collect()[::-1]
    assert (a.artist, a.song, a.auth, a.level, a.method, a.item_in_session) == ("1.50", "1E2", "-0.0", digits, "GET 1.50, 2", 3)
    assert (b.artist, b.location, b.gender, b.first_name, b.user_agent) == ("7.00", "7.00", "true", None, '\\" 1.0: 2.0, \\')
    long = '{"userAgent": "%s", "artist": 1.0}' % ('x\\"1.5 ' * 20_000)
    assert [r.artist for r in jsonload.stage_events(lines_df(spark, [long]), EVENT_PATHS).select("artist").collect()] == ["1.0"]
