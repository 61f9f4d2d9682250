"""The streamed warehouse equals the batch load, however the input is cut and whenever the run is stopped."""

import os
import time

import pytest

from melodex.plans import pipeline, star
from melodex.plans.warehouse import Warehouse
from melodex.schemas import SPECS
from melodex.sources import jsonload
from melodex.streaming import common, etl
from melodex.streaming import star as stream_star

TABLES = ("staging_events", "staging_songs", "quarantine_events", "quarantine_songs", "songplays", "users", "songs", "artists", "time")


def rows(df):
    return sorted(map(tuple, df.drop("songplay_id").collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return [spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("log_lines", "song_files", "json_paths")]


@pytest.fixture(scope="module")
def expected(spark, raw):
    wh = Warehouse.fresh(spark, "batch")
    pipeline.run_etl(wh, *raw, quarantine=True)
    return {t: rows(wh.read(t)) for t in TABLES}


def land(df, folder, part, parts):
    """Write one of ``parts`` slices of ``df`` in arrival order as one more file of ``folder``."""
    ranked = df.selectExpr("*", f"ntile({parts}) over (order by arrived_at) as part")
    ranked.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(str(folder))
    time.sleep(0.01)


def run(spark, wh, raw, folders, checkpoint):
    lines, files = (common.read_stream(spark, str(f), "*.parquet", df.schema, 1) for f, df in zip(folders, raw))
    paths = [jsonload.path_list(raw[2], t) for t in ("events", "songs")]
    etl.stream_etl(lines, files, *paths, wh, checkpoint)


@pytest.mark.parametrize("songs_first", [True, False])
def test_streamed_tables_equal_the_batch_load_across_restarts(spark, raw, expected, tmp_path, songs_first):
    wh, checkpoint = Warehouse.fresh(spark, "streamed"), common.new_checkpoint(spark, "etl")
    folders = tmp_path / "lines", tmp_path / "files"
    first, second = (1, 0) if songs_first else (0, 1)
    for folder in folders:
        os.mkdir(folder)
    land(raw[first], folders[first], 1, 2)
    run(spark, wh, raw, folders, checkpoint)
    land(raw[first], folders[first], 2, 2)
    land(raw[second], folders[second], 1, 1)
    run(spark, wh, raw, folders, checkpoint)
    run(spark, wh, raw, folders, checkpoint)  # nothing new
    for table in TABLES:
        assert rows(wh.read(table)) == expected[table], table
        assert wh.read(table).columns == SPECS[table].columns
    ids = [r.songplay_id for r in wh.read("songplays").collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 0


def test_users_survive_a_stop_while_they_are_written(spark, sf0001, monkeypatch):
    log = spark.read.parquet(f"{sf0001}/play_log.parquet")
    parts = [log.where("user_id % 2 = 0"), log.where("user_id % 2 = 1")]
    wh = Warehouse.fresh(spark, "stopped")
    stream_star.merge_users(wh, parts[0])
    sql = type(spark).sql

    def stopping(self, text, *args, **more):
        if "RENAME TO" in text:
            raise KeyboardInterrupt
        return sql(self, text, *args, **more)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "sql", stopping)
        stream_star.merge_users(wh, parts[1])
    stream_star.merge_users(wh, parts[1])
    assert rows(wh.read("users")) == rows(star.build_users(log))
