"""Streaming staging loads from arriving raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.functions.timeparts import MS_PER_DAY, epoch_day
from melodex.plans.warehouse import Warehouse
from melodex.schemas import QUARANTINE_EVENTS, STAGING_EVENTS
from melodex.session import stored
from melodex.sources import jsonload
from melodex.sources.tables import spread
from melodex.streaming.common import batch_spec, run_to_end, write_batch

STREAM_EVENTS = batch_spec("staging_events", STAGING_EVENTS)
STREAM_QUARANTINE = batch_spec("quarantine_events", QUARANTINE_EVENTS)


def stream_stage_events(
    lines: DataFrame, paths: list[str], wh: Warehouse, checkpoint: str, available_now: bool = True
):
    """Append each micro-batch's good lines to staging, bad lines to quarantine.

    ``lines`` is a streaming DataFrame of (file, line_no, line, ...). Both
    sinks are replaced per batch id, so restarts from ``checkpoint`` neither
    repeat nor skip lines. Returns the started query.
    """
    jsonload.check_paths(paths, STAGING_EVENTS)

    def load(batch: DataFrame, batch_id: int) -> None:
        good, bad = jsonload.stage_events_with_quarantine(batch, paths)
        write_batch(wh, good, STREAM_EVENTS, batch_id)
        write_batch(wh, bad, STREAM_QUARANTINE, batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


DAILY_PLAYS = batch_spec(
    "daily_plays_stream", T.StructType([T.StructField("day", T.DateType()), T.StructField("plays", T.LongType())])
)
EVENT_TIME_LOG = batch_spec("event_time_log", T.StructType([T.StructField("max_ts", T.LongType())]))


def _newest_before(wh: Warehouse, batch_id: int) -> int | None:
    """Largest event time of the batches before ``batch_id`` (one scalar)."""
    if not wh.exists(EVENT_TIME_LOG.name):
        return None
    log = wh.read(EVENT_TIME_LOG.name).where(F.col("batch_id") < batch_id)
    return log.agg(F.max("max_ts")).first()[0]


def stream_daily_plays(
    lines: DataFrame, paths: list[str], wh: Warehouse, checkpoint: str, lateness_ms: int = 2 * MS_PER_DAY
) -> DataFrame:
    """Daily play counts from arriving log lines, dropping lines later than ``lateness_ms``.

    The watermark of a micro-batch is the newest event time of all earlier
    batches minus the lateness; a play whose ``ts`` is older is dropped.
    Each batch stores its per-day counts and its newest event time under its
    batch id, so a replayed batch recomputes the same watermark and replaces
    its own rows. The current count of a day is the sum over batches. A batch
    is parsed once, and both results come from its few rows per day.
    """
    jsonload.check_paths(paths, STAGING_EVENTS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = _newest_before(wh, batch_id)
        in_time = F.lit(True) if newest is None else F.col("ts") >= F.lit(newest - lateness_ms)
        # Grouped before other pages are left out: a filter would parse each line a second time.
        rows = jsonload.stage_events(spread(batch.select("line")), paths, strict=False)
        is_play = F.coalesce((F.col("page") == "NextSong") & F.col("ts").isNotNull(), F.lit(False))
        days = rows.groupBy(F.when(is_play, epoch_day("ts")).alias("day")).agg(
            F.count_if(in_time).alias("plays"), F.max("ts").alias("max_ts")
        )
        days = stored(days, "days").where("day is not null")
        write_batch(wh, days.where("plays > 0").select("day", "plays"), DAILY_PLAYS, batch_id)
        write_batch(wh, days.agg(F.max("max_ts").alias("max_ts")), EVENT_TIME_LOG, batch_id)

    query = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_to_end(query.trigger(availableNow=True).start())
    return daily_play_counts(wh)


def daily_play_counts(wh: Warehouse) -> DataFrame:
    wh.create_table(DAILY_PLAYS)
    return wh.read(DAILY_PLAYS.name).groupBy("day").agg(F.sum("plays").cast("bigint").alias("plays"))
