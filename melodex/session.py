"""Session helpers: checkpoint location and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.cbo.enabled": "true",  # joins are planned with the statistics stored with the tables
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="melodex-ckpt-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and joins plan with its real size.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{unique_name(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
