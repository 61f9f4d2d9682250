"""Erasing the personal data of users from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.plans.warehouse import Warehouse
from melodex.session import stored

CANCELLED_PAGE = "Cancellation Confirmation"
# Staged events come last: they tell who cancelled, also to a run that has to finish a stopped one.
PERSONAL_TABLES = ("songplays", "users", "staging_events")


def cancelled_user_ids(events: DataFrame) -> DataFrame:
    """Each user who confirmed a cancellation, once."""
    return events.where((F.col("page") == CANCELLED_PAGE) & F.col("user_id").isNotNull()).select("user_id").distinct()


def erase_cancelled_users(wh: Warehouse) -> DataFrame:
    """Remove all rows of cancelled users from staging events, songplays and users.

    A table with such rows is written anew without them and its old files are
    deleted, so none of the rows is left on disk. Tables without them stay
    untouched, which makes a second run free of writes. A run that was
    stopped can simply be repeated. Returns (table_name, removed, row_count).
    """
    for table in PERSONAL_TABLES:
        wh.finish_replacement(table)
    # Stored, so that Spark knows how few they are and need not sort the tables to join them.
    gone = stored(cancelled_user_ids(wh.read("staging_events")), "cancelled_users")
    counts = []
    for table in PERSONAL_TABLES:
        before = wh.read(table).count()
        removed = wh.read(table).join(gone, "user_id", "left_semi").count()
        if removed:
            wh.replace(wh.read(table).join(gone, "user_id", "left_anti"), table)
        counts.append((table, removed, before - removed))
    return wh.spark.createDataFrame(counts, "table_name string, removed bigint, row_count bigint")
