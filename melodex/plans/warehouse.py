"""Warehouse tables in the session catalog: lifecycle, writes and layout.

Tables are managed Parquet tables in one database. Layout follows each
table's spec: fact and songs are hash-bucketed (rows of one key in one
bucket) and sorted inside each bucket file; the other dimensions are
written in global key order so Parquet min/max statistics skip row groups.

Writes append (``insertInto``) or replace (``insertInto(overwrite=True)``)
and always go through the NOT NULL guard, so a NULL in a required column
fails the write's tasks and the aborted write commits nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.operators.relational import enforce_not_null
from melodex.schemas import ALL_TABLES, SPECS, TableSpec
from melodex.session import unique_name

FILE_NAMES = T.StructType([T.StructField("file_name", T.StringType())])


def _ddl_type(dt) -> str:
    return dt.simpleString()


class Warehouse:
    """A database of warehouse tables with layout-aware writes."""

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None):
        """``buckets`` defaults to the session's shuffle parallelism, which a
        cluster sizes to its data, so bucket files grow with the cluster."""
        self.spark = spark
        self.database = database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "melodex", buckets: int | None = None) -> Warehouse:
        """A new, empty database whose name no earlier run used."""
        return cls(spark, unique_name(prefix), buckets)

    def location(self) -> str:
        """Storage folder of the database."""
        return self.spark.catalog.getDatabase(self.database).locationUri

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # -- lifecycle -------------------------------------------------------
    def create_table(self, spec: TableSpec) -> None:
        self.finish_replacement(spec.name)
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in spec.schema.fields)
        layout = ""
        if spec.partition_by:
            layout += " PARTITIONED BY (" + ", ".join(spec.partition_by) + ")"
        if spec.bucket_by:
            layout += f" CLUSTERED BY ({spec.bucket_by})"
            if spec.sort_by:
                layout += f" SORTED BY ({spec.sort_by})"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({cols}) USING parquet{layout}")

    def create_tables(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Create the tables that do not exist yet; existing tables are untouched."""
        for spec in specs:
            self.create_table(spec)

    def drop_tables(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        for spec in specs:
            # An unfinished replacement would otherwise bring the rows back.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name + '_next')}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def reset(self, specs: Sequence[TableSpec] = ALL_TABLES) -> None:
        """Drop, then create, the given tables."""
        self.drop_tables(specs)
        self.create_tables(specs)

    # -- writes ----------------------------------------------------------
    def _prepared(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        rows = enforce_not_null(df.select(*spec.columns), spec.required, spec.name)
        if spec.bucket_by:
            # Range-partition on (bucket, sort key): a bucket holding a hot key
            # is split across several write tasks instead of one.
            bucket = F.pmod(F.hash(F.col(spec.bucket_by)), F.lit(self.buckets))
            keys = [bucket] + ([F.col(spec.sort_by)] if spec.sort_by else [])
            return rows.repartitionByRange(*keys)
        if spec.sort_by:
            return rows.orderBy(F.col(spec.sort_by).asc_nulls_last())
        return rows

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows (columns picked by name) to ``table``."""
        spec = SPECS[table]
        self.create_table(spec)
        self._prepared(df, spec).write.insertInto(self.name(table), overwrite=False)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace the contents of ``table`` with ``df``."""
        spec = SPECS[table]
        self.create_table(spec)
        self._prepared(df, spec).write.insertInto(self.name(table), overwrite=True)

    def replace(self, df: DataFrame, table: str | TableSpec) -> None:
        """Replace the contents of ``table`` with ``df``, which may read the table itself.

        The rows are written to a new table beside the old one, which then
        gives way to it, files included. A run that stops in between leaves
        one of the two complete; ``finish_replacement`` tells which.
        """
        spec = SPECS[table] if isinstance(table, str) else table
        self.finish_replacement(spec.name)
        new = replace(spec, name=f"{spec.name}_next")
        self.create_table(new)
        self._prepared(df, spec).write.insertInto(self.name(new.name), overwrite=False)
        last = self._last_append(spec.name)
        if last.startswith("finished "):
            self._set_last_append(new.name, last)
        self.spark.sql(f"ALTER TABLE {self.name(new.name)} SET TBLPROPERTIES ('complete' = 'true')")
        self.finish_replacement(spec.name)

    def finish_replacement(self, table: str) -> None:
        """Bring a replacement of ``table`` that stopped half-way to its end, or undo it if its rows were not all written."""
        new = f"{table}_next"
        if not self.exists(new):
            return
        if self.spark.sql(f"SHOW TBLPROPERTIES {self.name(new)}").where("key = 'complete'").isEmpty():
            self.spark.sql(f"DROP TABLE {self.name(new)} PURGE")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)} PURGE")
        self.spark.sql(f"ALTER TABLE {self.name(new)} RENAME TO {self.name(table)}")

    def compact(self, table: str) -> None:
        """Merge the data files of ``table``, each sorted as declared, without changing a row.

        Many small appends leave many small files. Afterwards their number
        follows from the buckets and the amount of data alone. A stopped run
        loses nothing and can be repeated.
        """
        self.finish_replacement(table)
        self.replace(self.read(table), table)

    def _last_append(self, table: str) -> str:
        """``started`` or ``finished`` and the label of the latest ``append_once``; empty without one."""
        if not self.exists(table):
            return ""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where("key = 'last_append'").first()
        return found["value"] if found else ""

    def _set_last_append(self, table: str, value: str) -> None:
        text = value.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('last_append' = '{text}')")

    def append_once(self, df: DataFrame, table: str, label: str) -> None:
        """Append all rows of ``df``, unless the latest such append to ``table`` had the same ``label``.

        Before the write, the names of the table's data files are stored
        beside it. If a run stops half-way, ``undo_stopped_append`` brings the
        table back to the rows of those files.
        """
        self.create_table(SPECS[table])
        if self._last_append(table) == f"finished {label}":
            return
        self.undo_stopped_append(table)
        files = self.spark.table(self.name(table)).select("_metadata.file_name").distinct()
        self.replace(files, TableSpec(f"{table}_files", FILE_NAMES))
        self._set_last_append(table, f"started {label}")
        self.append(df, table)
        self._set_last_append(table, f"finished {label}")

    def undo_stopped_append(self, table: str) -> None:
        """Remove the rows that an unfinished ``append_once`` left in ``table``, if there are any."""
        self.finish_replacement(table)
        if not self._last_append(table).startswith("started "):
            return
        rows = self.spark.table(self.name(table)).select("*", "_metadata.file_name")
        earlier = self.read(f"{table}_files")
        if rows.join(earlier, "file_name", "left_anti").isEmpty():
            self._set_last_append(table, "")
        else:
            self.replace(rows.join(earlier, "file_name", "left_semi"), table)

    def read(self, table: str) -> DataFrame:
        """The rows of ``table`` in its declared columns, without those that only serve its layout."""
        if not self.exists(table):
            self.finish_replacement(table)
        rows = self.spark.table(self.name(table))
        return rows.select(*SPECS[table].columns) if table in SPECS else rows

    def max_value(self, table: str, column: str) -> int | None:
        """Largest value of a numeric column (a single scalar)."""
        return self.read(table).agg(F.max(column)).first()[0]

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """(table_name, row_count) of each table, as one Spark plan."""
        parts = [
            self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
        return reduce(DataFrame.unionByName, parts)

    def collect_statistics(self, tables: Sequence[str], error: float = 0.01) -> DataFrame:
        """Count rows, NULLs and distinct values of every column and store the counts with the tables.

        Later plans over the tables find them there, and replicate a side that
        is small after its filters instead of shuffling both. Distinct values
        are estimated with a relative standard ``error``. Returns
        (table_name, column_name, row_count, null_count, distinct_count).
        """
        setting = "spark.sql.statistics.ndv.maxError"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, str(error))
        try:
            for table in tables:
                self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS")
        finally:
            self.spark.conf.set(setting, before)
        rows = []
        for table in tables:
            total = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}").where("col_name = 'Statistics'").first().data_type
            total = int(re.search(r"(\d+) rows", total).group(1))
            for column in self.read(table).columns:
                about = dict(self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)} `{column}`").collect())
                # An empty table keeps no counts of its columns.
                nulls, distinct = (about.get(k, "NULL") for k in ("num_nulls", "distinct_count"))
                rows.append((table, column, total, int(nulls) if nulls != "NULL" else 0, float(distinct) if distinct != "NULL" else 0.0))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count double"
        )

    def null_counts(self, tables: Sequence[str]) -> DataFrame:
        """(table_name, row_count, null_count) of each table, NULLs over all its columns."""
        parts = []
        for t in tables:
            df = self.read(t)
            nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
            parts.append(df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"), nulls.alias("null_count")))
        return reduce(DataFrame.unionByName, parts)
