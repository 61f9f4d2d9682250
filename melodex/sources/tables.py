"""Reading the raw input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("play_log", "song_records", "log_lines", "song_files", "json_paths")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity rows, in staging-events column order."""
    return read_table(spark, data_dir, "play_log")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed song metadata rows, in staging-songs column order."""
    return read_table(spark, data_dir, "song_records")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it arrives in fewer.

    Raw text tables that come as one large file would otherwise be parsed
    by one task; many-file inputs already have enough splits and are left
    alone, so this adds no shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
