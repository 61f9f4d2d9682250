"""Physical plan checks: pushdown, pruning, bounded top-k, no Python in the core jobs."""

import pytest

from melodex import jobs
from melodex.plans import star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["top_artists", "hourly_activity", "build_users", "session_summary", "level_changes", "unmatched_plays"],
)
def test_core_jobs_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_hourly_activity_pushes_the_month_to_the_scan(spark, sf0001):
    text = plan_text(jobs.hourly_activity(spark, sf0001))
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text


def test_top_artists_is_a_bounded_top_k_with_pruned_scans(spark, sf0001):
    df = jobs.top_artists(spark, sf0001)
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(page,NextSong)" in text
    assert "registration" not in text.split("ReadSchema")[1].split("\n")[0]


def test_latest_versions_limit_ranks_before_the_shuffle(spark, sf0001):
    songs = spark.read.parquet(f"{sf0001}/song_records.parquet")
    text = plan_text(star.build_songs(songs))
    assert "WindowGroupLimit" in text
