"""Generic operators: dense ids, latest-per-key ties, the NOT NULL guard."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from melodex.operators.relational import (
    assign_surrogate_key,
    audit_primary_key,
    enforce_not_null,
    latest_per_key,
    null_counts,
    probably_in,
)


def test_surrogate_key_equals_global_row_number(spark):
    rng = random.Random(3)
    rows = {(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b", "é", "Z"]), rng.randint(0, 50)) for _ in range(400)}
    df = spark.createDataFrame(list(rows), "a int, b string, c int").repartition(7)
    got = assign_surrogate_key(df, "id", ["a", "b", "c"], start=10)
    order = [F.col(c).asc_nulls_last() for c in ("a", "b", "c")]
    expected = df.withColumn("id", F.row_number().over(Window.orderBy(*order)) + 9)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select("id", "a", "b", "c").collect()))
    ids = [r.id for r in got.collect()]
    assert sorted(ids) == list(range(10, 10 + len(rows)))


def test_surrogate_key_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 13, str(i)) for i in range(300)], "k int, v string")
    one = assign_surrogate_key(df.coalesce(1), "id", ["k", "v"]).collect()
    many = assign_surrogate_key(df.repartition(11), "id", ["k", "v"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_surrogate_key_of_distinct_rows(spark):
    rows = [(i % 7 or None, str(i % 3), None if i % 5 else "x") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v string, w string").repartition(9)
    got = assign_surrogate_key(df, "id", ["k", "v", "w"], start=5, distinct=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, assign_surrogate_key(df.distinct(), "id", ["k", "v", "w"], start=5).collect()))
    assert sorted(r.id for r in got.collect()) == list(range(5, 5 + len(set(rows))))


def test_latest_per_key_keeps_ties_and_equals_join_to_max(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, 1, 2, 3]), rng.choice(["x", "y"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v int, payload string")
    got = latest_per_key(df, ["k"], "v")
    clean = df.dropna(subset=["k", "v"])
    maxes = clean.groupBy("k").agg(F.max("v").alias("v"))
    expected = clean.join(maxes, ["k", "v"]).select("k", "v", "payload")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_latest_per_key_plan_limits_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = latest_per_key(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_enforce_not_null_fails_the_write_and_stores_nothing(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    target = str(tmp_path / "out")
    with pytest.raises(Exception, match="NULL in required column t.k"):
        enforce_not_null(df, ["k"], "t").write.parquet(target)
    assert not (tmp_path / "out").exists() or not list((tmp_path / "out").glob("*.parquet"))


def test_audit_and_null_counts(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, None)], "k int, v string")
    assert [tuple(r) for r in audit_primary_key(df, ["k"]).collect()] == [(1, 2)]
    assert sorted(map(tuple, null_counts(df, ["k", "v"]).collect())) == [("k", 0), ("v", 2)]


def test_rows_that_may_be_in_another_table(spark):
    numbers = spark.range(20_000).withColumn("name", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")))
    other = numbers.where("id % 100 = 0").select(F.col("name").alias("known"), F.col("id").alias("number"))
    kept = probably_in(numbers, ["id", "name"], other, ["number", "known"], bits=1 << 14)
    assert kept.columns == numbers.columns
    ids = [r.id for r in kept.collect()]
    assert set(range(0, 20_000, 100)) <= set(ids) and len(ids) == len(set(ids)) < 1_000
