"""Erasure, table replacement and table statistics."""

import pytest
from pyspark.sql import functions as F

from melodex.plans import erasure, pipeline, star
from melodex.plans.warehouse import Warehouse

TABLES = ("staging_events", "songplays", "users")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/play_log.parquet")
    # Made-up cancellations: the busiest user, one twice, one unknown and one without an id.
    events = [(1001, 5), (1002, 6), (1002, 7), (-5, 8), (None, 9)]
    page = spark.createDataFrame(events, "user_id int, ts long").withColumn("page", F.lit("Cancellation Confirmation"))
    return log.unionByName(page, allowMissingColumns=True), spark.read.parquet(f"{sf0001}/song_records.parquet")


@pytest.fixture()
def filled(spark, inputs):
    wh = Warehouse.fresh(spark, "erase")
    wh.append(inputs[0], "staging_events")
    pipeline.populate_star(wh, *inputs, tables=("songplays", "users"))
    return wh


def check_erased(spark, wh, events, before):
    gone = {r.user_id for r in events.where("page = 'Cancellation Confirmation' and user_id is not null").collect()}
    for table in TABLES:
        assert rows(wh.read(table)) == [r for r in before[table] if dict(zip(wh.read(table).columns, r))["user_id"] not in gone]
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.location()}/{table}")
        assert files.where(F.col("user_id").isin(list(gone))).isEmpty()
    assert not any(wh.exists(f"{t}_next") for t in TABLES)


def test_erased_users_leave_no_row_in_any_file(spark, inputs, filled):
    before = {t: rows(filled.read(t)) for t in TABLES}
    report = {r.table_name: (r.removed, r.row_count) for r in erasure.erase_cancelled_users(filled).collect()}
    check_erased(spark, filled, inputs[0], before)
    assert report == {t: (len(before[t]) - filled.read(t).count(), filled.read(t).count()) for t in TABLES}
    assert all(removed for removed, _ in report.values())
    again = erasure.erase_cancelled_users(filled).collect()
    assert {r.table_name: (r.removed, r.row_count) for r in again} == {t: (0, n) for t, (_, n) in report.items()}


@pytest.mark.parametrize(
    ("stop_at", "table"), [("SET TBLPROPERTIES", "staging_events"), ("DROP TABLE IF EXISTS", "songplays"), ("RENAME TO", "staging_events")]
)
def test_erasure_can_be_repeated_after_a_stop(spark, inputs, filled, stop_at, table, monkeypatch):
    before = {t: rows(filled.read(t)) for t in TABLES}
    sql = type(spark).sql

    def stopping(self, text, *args, **more):
        if stop_at in text and f"`{table}" in text:
            raise KeyboardInterrupt
        return sql(self, text, *args, **more)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "sql", stopping)
        erasure.erase_cancelled_users(filled)
    erasure.erase_cancelled_users(filled)
    check_erased(spark, filled, inputs[0], before)


def test_statistics_count_every_column_and_steer_joins(spark, inputs):
    events, songs = inputs
    wh = Warehouse.fresh(spark, "stats")
    pipeline.populate_star(wh, events, songs)
    found = {(r.table_name, r.column_name): r for r in wh.collect_statistics(pipeline.STAR_ORDER).collect()}
    assert len(found) == 31
    for (table, column), r in found.items():
        df = wh.read(table)
        exact = df.select(column).distinct().where(F.col(column).isNotNull()).count()
        assert (r.row_count, r.null_count) == (df.count(), df.where(F.col(column).isNull()).count())
        assert abs(r.distinct_count - exact) <= 0.05 * exact
    assert rows(wh.read("users")) == rows(star.build_users(events))

    # A part of a dimension is replicated if its estimated size allows, the whole one is not.
    settings = {"spark.sql.cbo.enabled": "true", "spark.sql.autoBroadcastJoinThreshold": "10000"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hours, facts = wh.read("time"), wh.read("songplays")
        small, large = (facts.join(t, "start_time")._jdf.queryExecution().sparkPlan().toString() for t in (hours.where("hour = 3"), hours))
        assert "BroadcastHashJoin" in small and "BroadcastHashJoin" not in large
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_erasure_does_not_sort_the_tables(spark, filled, monkeypatch):
    plans = []
    replace = Warehouse.replace

    def noting(wh, df, table):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace(wh, df, table)

    monkeypatch.setattr(Warehouse, "replace", noting)
    # Staged rows look large to Spark, the few users who cancelled do not.
    monkeypatch.setattr(erasure, "PERSONAL_TABLES", ("staging_events",))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        erasure.erase_cancelled_users(filled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and not any("SortMergeJoin" in p for p in plans)
