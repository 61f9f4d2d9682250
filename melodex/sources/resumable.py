"""A staging-events load that can stop at any point and be restarted.

Raw log files are named by arrival day (``.../YYYY-MM-DD-events-NNN.json``).
Every commit loads the files of some days that the load log does not list yet
into a partition of its own, then lists them in the log under that partition's
number. Rows of listed files are never touched again, also when another file
of the same day arrives later. A run that stops before the log is written
leaves a partition that no file is listed for. It never counts, since no later
commit takes its number.

Each good line's row thus ends up in staging exactly once. Bad lines go to a
quarantine table partitioned the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.plans.warehouse import Warehouse
from melodex.schemas import QUARANTINE_EVENTS, STAGING_EVENTS, TableSpec
from melodex.session import stored
from melodex.sources import jsonload

LOAD = T.StructField("load_id", T.LongType())
EVENTS_BY_LOAD = TableSpec(
    "staging_events_by_load", T.StructType(STAGING_EVENTS.fields + [LOAD]), partition_by=("load_id",)
)
QUARANTINE_BY_LOAD = TableSpec(
    "quarantine_events_by_load", T.StructType(QUARANTINE_EVENTS.fields + [LOAD]), partition_by=("load_id",)
)
LOAD_LOG = TableSpec(
    "staging_load_log",
    T.StructType([T.StructField("file", T.StringType()), LOAD, T.StructField("committed_at", T.TimestampType())]),
)


def file_date(file: Column) -> Column:
    """The arrival day written in a log file's name, NULL without one."""
    return F.try_to_date(F.regexp_extract(file, r"(\d{4}-\d{2}-\d{2})-events", 1))


def _insert(wh: Warehouse, df: DataFrame, spec: TableSpec) -> None:
    df.select(*spec.columns).write.insertInto(wh.name(spec.name), overwrite=False)


def pending_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """(file, file_date) of the files that the load log does not list."""
    done = wh.read(LOAD_LOG.name).select("file").distinct()
    files = lines.select("file").distinct().join(done, "file", "left_anti")
    return stored(files.select("file", file_date(F.col("file")).alias("file_date")), "pending_files")


def committed_rows(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Rows of a table filled by the resumable load that belong to a finished commit."""
    return wh.read(spec.name).join(wh.read(LOAD_LOG.name).select("load_id").distinct(), "load_id", "left_semi")


def resume_staging_load(
    wh: Warehouse, lines: DataFrame, paths: list[str], days_per_commit: int = 31, max_commits: int | None = None
) -> DataFrame:
    """Load ``lines`` (file, line_no, line) into the resumable staging table.

    ``max_commits`` bounds how many commits this run makes (None: all).
    Returns the staging rows committed so far (the 18 staging columns).
    """
    jsonload.check_paths(paths, STAGING_EVENTS)
    for spec in (EVENTS_BY_LOAD, QUARANTINE_BY_LOAD, LOAD_LOG):
        wh.create_table(spec)
    pending = pending_files(wh, lines)
    days = [r.file_date for r in pending.select("file_date").distinct().orderBy("file_date").collect()]
    chunks = [days[i : i + days_per_commit] for i in range(0, len(days), days_per_commit)]
    last = max(wh.max_value(t.name, "load_id") or 0 for t in (EVENTS_BY_LOAD, QUARANTINE_BY_LOAD, LOAD_LOG))
    for load_id, chunk in enumerate(chunks[:max_commits], last + 1):
        of_chunk = F.col("file_date").isin([d for d in chunk if d is not None])
        files = pending.where(F.coalesce(of_chunk, F.lit(None in chunk))).select("file")
        text = lines.join(files, "file", "left_semi")
        parsed = stored(jsonload.extract(text, "line", paths, STAGING_EVENTS), "parsed_events")
        good, bad = jsonload.split_extracted(parsed, "line", STAGING_EVENTS, ["file", "line_no"])
        load = F.lit(load_id).cast("long")
        _insert(wh, good.withColumn("load_id", load), EVENTS_BY_LOAD)
        _insert(wh, bad.withColumn("load_id", load), QUARANTINE_BY_LOAD)
        log = files.withColumn("load_id", load).withColumn("committed_at", F.current_timestamp())
        _insert(wh, log, LOAD_LOG)
    return committed_rows(wh, EVENTS_BY_LOAD).select(*STAGING_EVENTS.fieldNames())
