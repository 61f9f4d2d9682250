"""Shared pieces of the streaming jobs: sources, checkpoints and idempotent batch sinks.

Sinks written from ``foreachBatch`` are partitioned by micro-batch id and
replaced with a dynamic partition overwrite. A batch that is re-run after
a failure (Spark replays it from the checkpoint with the same input and
state) replaces its own partition instead of adding rows twice, which
makes the sink exactly-once.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from melodex.plans.warehouse import Warehouse
from melodex.schemas import TableSpec
from melodex.session import checkpoint_dir, unique_name

BATCH = T.StructField("batch_id", T.LongType())


def batch_spec(name: str, schema: T.StructType) -> TableSpec:
    """The warehouse table ``name`` as a stream fills it, with a partition for each micro-batch.

    ``Warehouse.read`` leaves the ``batch_id`` column out.
    """
    return TableSpec(name, T.StructType(schema.fields + [BATCH]), partition_by=("batch_id",))


def read_stream(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files matching ``pattern`` in ``folder`` as a stream, in the order in which they land."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table as a stream, be it a folder of part files or a single file."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return read_stream(spark, path, "*.parquet", schema, max_files_per_trigger)
    return read_stream(spark, location.getParent().toString(), location.getName(), schema, max_files_per_trigger)


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder for one stream, inside the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{unique_name(name)}"


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_batch(wh: Warehouse, df: DataFrame, spec: TableSpec, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of ``spec`` with ``df`` (idempotent per batch)."""
    wh.create_table(spec)
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*spec.columns)
    # A micro-batch runs on its own session clone: set the mode where the write runs.
    with dynamic_overwrite(rows.sparkSession):
        rows.write.insertInto(wh.name(spec.name), overwrite=True)


def read_batch(wh: Warehouse, spec: TableSpec, batch_id: int) -> DataFrame:
    """The rows that a micro-batch has written to ``spec``, read back from its partition."""
    return wh.spark.table(wh.name(spec.name)).where(F.col("batch_id") == batch_id)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
