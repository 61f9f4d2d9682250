"""Warehouse runs: appends, overwrites, incremental ids, layouts and the resumable load."""

import glob
import os
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from melodex.plans import pipeline, star
from melodex.plans.warehouse import Warehouse
from melodex.schemas import STAGING_EVENTS
from melodex.sources import jsonload, resumable


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/play_log.parquet"), spark.read.parquet(f"{sf0001}/song_records.parquet")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_rerun_appends_every_row_twice_with_continuing_ids(spark, inputs):
    ev, so = inputs
    wh = Warehouse.fresh(spark, "t")
    first = counts(pipeline.populate_star(wh, ev, so))
    second = counts(pipeline.populate_star(wh, ev, so))
    assert second == {k: 2 * v for k, v in first.items()}
    n = first["songplays"]
    ids = sorted(r.songplay_id for r in wh.read("songplays").collect())
    assert ids == list(range(2 * n))
    built = star.build_songplays(ev, so)
    stored = wh.read("songplays")
    second_copy = stored.where(F.col("songplay_id") >= n).withColumn("songplay_id", F.col("songplay_id") - n)
    assert sorted(map(tuple, second_copy.collect())) == sorted(map(tuple, built.collect()))


def test_overwrite_replaces_leftovers_and_is_idempotent(spark, inputs):
    ev, so = inputs
    wh = Warehouse.fresh(spark, "t")
    pipeline.populate_star(wh, ev, so, tables=("songplays", "users"))
    once = counts(pipeline.populate_star(wh, ev, so, mode="overwrite"))
    twice = counts(pipeline.populate_star(wh, ev, so, mode="overwrite"))
    clean = counts(pipeline.populate_star(Warehouse.fresh(spark, "t"), ev, so))
    assert once == twice == clean
    assert min(r.songplay_id for r in wh.read("songplays").collect()) == 0


def test_incremental_batches_equal_one_build(spark, inputs):
    ev, so = inputs
    got = pipeline.append_songplays_in_batches(Warehouse.fresh(spark, "t"), ev, so, [1746057600000])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, star.build_songplays(ev, so).collect()))


def test_songplays_layout_buckets_and_sorts(spark, inputs):
    ev, so = inputs
    wh = Warehouse.fresh(spark, "t", buckets=4)
    pipeline.write_star_layout(wh, {"songplays": star.build_songplays(ev, so)})
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('songplays')}").collect()}
    assert detail.get("Num Buckets") == "4"
    assert "user_id" in detail.get("Bucket Columns", "") and "start_time" in detail.get("Sort Columns", "")
    location = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('songplays')}").where("col_name = 'Location'")
    path = location.first().data_type.replace("file:", "")
    buckets_of_user = {}
    for f in glob.glob(os.path.join(path, "*.parquet")):
        bucket = int(os.path.basename(f).split("_")[-1].split(".")[0])
        table = pq.read_table(f, columns=["user_id", "start_time"])
        times = table.column("start_time").to_pylist()
        assert times == sorted(times)
        for u in set(table.column("user_id").to_pylist()):
            buckets_of_user.setdefault(u, set()).add(bucket)
    assert all(len(b) == 1 for b in buckets_of_user.values())
    assert wh.read("songplays").count() == star.build_songplays(ev, so).count()


def test_failed_fact_write_keeps_table_unchanged(spark, inputs):
    _, so = inputs
    from tests.test_star import ev

    wh = Warehouse.fresh(spark, "t")
    bad = spark.createDataFrame(
        [ev(artist=r.artist_name, song=r.title, length=r.duration, ts=0, user_id=1, session_id=None)
         for r in so.where("song_id is not null and artist_id is not null and duration is not null").limit(1).collect()],
        STAGING_EVENTS,
    )
    with pytest.raises(Exception, match="session_id"):
        pipeline.populate_star(wh, bad, so)
    assert not wh.exists("songplays") or wh.read("songplays").count() == 0


def test_resumable_load_counts_nothing_twice_after_a_stop_before_the_log(spark, monkeypatch):
    from tests.test_jsonload import EVENT_PATHS

    # Made-up lines: the first day holds only a broken one.
    rows = [("2025-03-01-events-000.json", 0, "{"), ("2025-03-02-events-000.json", 0, '{"ts": 1}'), ("2025-03-02-events-000.json", 1, '{"ts": 2}')]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    wh = Warehouse.fresh(spark, "resume")
    insert = resumable._insert

    def stopping(wh, df, spec):
        if spec is resumable.LOAD_LOG:
            raise KeyboardInterrupt
        insert(wh, df, spec)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(resumable, "_insert", stopping)
        resumable.resume_staging_load(wh, lines, EVENT_PATHS)
    assert resumable.resume_staging_load(wh, lines, EVENT_PATHS, days_per_commit=1, max_commits=1).count() == 0
    assert sorted(r.ts for r in resumable.resume_staging_load(wh, lines, EVENT_PATHS).collect()) == [1, 2]
    assert resumable.committed_rows(wh, resumable.QUARANTINE_BY_LOAD).count() == 1


def test_resumable_load_survives_stops_and_partial_writes(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    paths = jsonload.path_list(spark.read.parquet(f"{sf0001}/json_paths.parquet"), "events")
    wh = Warehouse.fresh(spark, "t")
    resumable.resume_staging_load(wh, lines, paths, days_per_commit=1, max_commits=2)
    # A stopped run left rows behind without recording their files.
    first = resumable.pending_files(wh, lines).orderBy("file_date", "file").first()
    assert first is not None
    good, _ = jsonload.split_good_bad(lines.where(F.col("file") == first.file).limit(3), "line", paths, STAGING_EVENTS, ["file", "line_no"])
    orphan = good.withColumn("load_id", F.lit(3).cast("long"))
    orphan.select(*resumable.EVENTS_BY_LOAD.columns).write.insertInto(wh.name(resumable.EVENTS_BY_LOAD.name))
    final = resumable.resume_staging_load(wh, lines, paths, days_per_commit=5)
    expected, _ = jsonload.stage_events_with_quarantine(lines, paths)
    assert sorted(map(tuple, final.collect()), key=repr) == sorted(
        map(tuple, expected.select(*STAGING_EVENTS.fieldNames()).collect()), key=repr
    )
    assert resumable.pending_files(wh, lines).isEmpty()
    # A later file of a day that is loaded, and one without a date, add their rows and remove none.
    extra = lines.limit(5).withColumn("file", F.concat(F.regexp_extract("file", "^.*/", 0), F.lit("2025-03-01-events-999.json")))
    undated = lines.limit(4).withColumn("file", F.lit("log_data/extra.json"))
    more, _ = jsonload.stage_events_with_quarantine(extra.unionByName(undated), paths)
    n = len(expected.collect())
    assert resumable.resume_staging_load(wh, extra.unionByName(undated), paths).count() == n + more.count()


def test_run_etl_with_quarantine_fills_nine_tables(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    files = spark.read.parquet(f"{sf0001}/song_files.parquet")
    paths = spark.read.parquet(f"{sf0001}/json_paths.parquet")
    got = counts(pipeline.run_etl(Warehouse.fresh(spark, "t"), lines, files, paths, quarantine=True))
    assert set(got) == {
        "staging_events", "staging_songs", "quarantine_events", "quarantine_songs",
        "songplays", "users", "songs", "artists", "time",
    }
    assert got["staging_events"] + got["quarantine_events"] == lines.where("trim(line) != ''").count()


def test_strict_run_stops_at_the_first_bad_document(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    files = spark.read.parquet(f"{sf0001}/song_files.parquet")
    paths = spark.read.parquet(f"{sf0001}/json_paths.parquet")
    event_paths = jsonload.path_list(paths, "events")
    bad_lines = jsonload.validate_log_lines(lines, event_paths).count()
    wh = Warehouse.fresh(spark, "t")
    if bad_lines:
        with pytest.raises(Exception, match="bad input document"):
            pipeline.run_etl(wh, lines, files, paths)
        assert wh.read("staging_events").count() == 0
        assert wh.read("songplays").count() == 0
    else:
        pipeline.run_etl(wh, lines, files, paths)


def test_reset_and_strict_run_twice(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    wh = Warehouse.fresh(spark, "t")
    runs = []
    for _ in range(2):
        pipeline.reset_warehouse(wh)
        assert wh.read("staging_events").count() == wh.read("time").count() == 0
        runs.append(counts(pipeline.run_etl(wh, read("valid_log_lines"), read("valid_song_files"), read("json_paths"))))
    assert runs[0] == runs[1] and len(runs[0]) == 7 and all(runs[0].values())
    again = pipeline.run_etl(wh, read("valid_log_lines"), read("valid_song_files"), read("json_paths"), mode="overwrite")
    assert counts(again) == runs[0]
    wh.drop_tables()
    assert not wh.exists("songplays")
