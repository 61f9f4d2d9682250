"""Bulk loading of JSON text into typed staging tables through ordered path lists.

Path ``i`` of a path list fills staging column ``i``. Documents are either
lines of log files (one JSON object per line) or whole song files (one
JSON object per file, pretty-printed or not). Blank documents are skipped.

Three modes share one parse:

* ``staged_rows`` with ``strict=True`` makes any bad document fail the job
  that evaluates it, so a write of the result commits nothing;
* ``rejections`` lists the documents the strict load would reject, with
  the reason and the first failing column;
* ``split_good_bad`` separates good rows from quarantined documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.functions.jsonvalues import (
    convert,
    is_blank,
    is_numeric_kind,
    json_path_literal,
    numbers_as_text,
    parse_document,
    variant_kind,
    variant_text,
)
from melodex.schemas import STAGING_EVENTS, STAGING_SONGS

TARGET_SCHEMAS = {"events": STAGING_EVENTS, "songs": STAGING_SONGS}


def path_list(paths: DataFrame, target: str) -> list[str]:
    """The ordered path list of ``target`` from a (target, position, path) table.

    The path table is configuration with one row per staging column, so
    collecting it to build the extraction plan is bounded.
    """
    rows = paths.where(F.col("target") == target).select("position", "path").distinct().orderBy("position").collect()
    return [r["path"] for r in rows]


def check_paths(paths: list[str], schema: T.StructType) -> None:
    """Reject a path list whose length differs from the staging column count."""
    if len(paths) != len(schema.fields):
        raise ValueError(f"path list has {len(paths)} entries; the staging table has {len(schema.fields)} columns")


def _extract(df: DataFrame, text_col: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Add ``_doc`` and, per staging column, its value and bad-value flag.

    The work is staged in separate projections (parse, extract raw values,
    describe them, convert) so each expensive expression is computed once
    per row instead of being repeated inside every expression that uses it.
    """
    check_paths(paths, schema)
    keep = [F.col(c) for c in df.columns]
    n = len(schema.fields)
    parsed = df.where(~is_blank(F.col(text_col))).select(*keep, parse_document(F.col(text_col)).alias("_doc"))
    raw = parsed.select(
        *keep,
        "_doc",
        *[F.try_variant_get(F.col("_doc"), json_path_literal(p), "variant").alias(f"_raw{i}") for i, p in enumerate(paths)],
    )
    described = raw.select(
        *keep,
        "_doc",
        *[variant_kind(F.col(f"_raw{i}")).alias(f"_kind{i}") for i in range(n)],
        *[variant_text(F.col(f"_raw{i}")).alias(f"_text{i}") for i in range(n)],
    )
    # A parsed number has lost its spelling; documents with one in a text column are parsed again with numbers as strings.
    texts = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.StringType)]
    spelled = F.coalesce(*[F.when(is_numeric_kind(F.col(f"_kind{i}")), F.lit(True)) for i in texts])
    described = described.select("*", F.when(spelled, F.try_parse_json(numbers_as_text(F.col(text_col)))).alias("_spelled"))
    cols: list[Column] = [*keep, F.col("_doc")]
    for i, field in enumerate(schema.fields):
        text = F.col(f"_text{i}")
        if i in texts:
            text = F.coalesce(F.try_variant_get(F.col("_spelled"), json_path_literal(paths[i]), "string"), text)
        conv = convert(F.col(f"_kind{i}"), text, field.dataType)
        cols.append(conv.value.cast(field.dataType).alias(field.name))
        cols.append(conv.bad.alias(f"_bad{i}"))
    converted = described.select(*cols)
    first_bad = F.coalesce(*[F.when(F.col(f"_bad{i}"), F.lit(f.name)) for i, f in enumerate(schema.fields)])
    flagged = converted.select(*keep, *schema.fieldNames(), "_doc", first_bad.alias("_first_bad"))
    reason = F.when(F.col("_doc").isNull(), F.lit("malformed")).when(F.col("_first_bad").isNotNull(), F.lit("bad_value"))
    return flagged.select(
        *keep,
        *schema.fieldNames(),
        reason.alias("_reason"),
        F.when(F.col("_doc").isNotNull(), F.col("_first_bad")).alias("_bad_column"),
    )


def _rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, evaluated on ``df``'s computed columns.

    A plain filter on a derived column is pushed below the projections that
    derive it, and the optimizer then inlines (and repeats) the whole
    parse-and-convert chain inside the filter. Exploding a zero- or
    one-element array drops the same rows but stays where it is written.
    """
    keep = F.explode(F.when(cond, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", keep.alias("_keep")).drop("_keep")


def staged_rows(
    df: DataFrame, text_col: str, paths: list[str], schema: T.StructType, strict: bool = True
) -> DataFrame:
    """Typed staging rows of every non-blank document.

    With ``strict`` a malformed document or a bad value raises an error in
    the job that evaluates the rows (the guard sits in every column, so any
    projection of the result keeps it).
    """
    ex = _extract(df, text_col, paths, schema)
    if not strict:
        return _rows_where(ex, F.col("_reason").isNull()).select(*schema.fieldNames())
    msg = F.concat(
        F.lit("bad input document ("), F.col("_reason"), F.lit(" "), F.coalesce(F.col("_bad_column"), F.lit("")),
        F.lit("): "), F.substring(F.col(text_col), 1, 200),
    )
    guarded = [
        F.when(F.col("_reason").isNotNull(), F.raise_error(msg)).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return ex.select(*guarded)


def rejections(df: DataFrame, text_col: str, paths: list[str], schema: T.StructType, keys: list[str]) -> DataFrame:
    """Documents the strict load rejects: ``keys`` + reason + bad_column."""
    ex = _extract(df, text_col, paths, schema)
    return _rows_where(ex, F.col("_reason").isNotNull()).select(
        *keys, F.col("_reason").alias("reason"), F.col("_bad_column").alias("bad_column")
    )


def split_good_bad(
    df: DataFrame, text_col: str, paths: list[str], schema: T.StructType, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """(good rows: ``keys`` + staging columns; quarantined documents: ``keys``, text, reason)."""
    return split_extracted(_extract(df, text_col, paths, schema), text_col, schema, keys)


def extract(df: DataFrame, text_col: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Parsed and converted documents with ``_reason`` and ``_bad_column`` (NULL for good ones)."""
    return _extract(df, text_col, paths, schema)


def split_extracted(
    ex: DataFrame, text_col: str, schema: T.StructType, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Good rows and quarantined documents of an ``extract`` result."""
    good = _rows_where(ex, F.col("_reason").isNull()).select(*keys, *schema.fieldNames())
    bad = _rows_where(ex, F.col("_reason").isNotNull()).select(*keys, text_col, F.col("_reason").alias("reason"))
    return good, bad


def read_json_text(spark: SparkSession, location: str, whole_file: bool) -> DataFrame:
    """Read JSON files under ``location`` (nested folders too) as text.

    One row per line (``file``, ``line``) or per file (``path``, ``body``).
    Line numbers are not available from a plain text scan, so line-level
    identities come from the file name and the line's own text.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if whole_file:
        return reader.text(location, wholetext=True).select(
            F.input_file_name().alias("path"), F.col("value").alias("body")
        )
    return reader.text(location).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def coerce_to_schema(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Convert text columns named like ``schema``'s fields to its types with the load rules.

    ``""`` is NULL for numbers, integers reject fractions, decimals round
    half away from zero. With ``strict`` a value that does not convert fails
    the job evaluating the result; otherwise it becomes NULL.
    """
    values, bads = [], []
    for f in schema.fields:
        text = F.col(f.name).cast("string")
        conv = convert(F.when(text.isNotNull(), F.lit("STRING")), text, f.dataType)
        values.append((f, conv.value.cast(f.dataType)))
        bads.append((f.name, conv.bad))
    if not strict:
        return df.select(*[v.alias(f.name) for f, v in values])
    first_bad = F.coalesce(*[F.when(b, F.lit(n)) for n, b in bads])
    msg = F.concat(F.lit("value does not convert in column "), first_bad)
    return df.select(
        *[F.when(first_bad.isNotNull(), F.raise_error(msg)).otherwise(v).cast(f.dataType).alias(f.name) for f, v in values]
    )


def load_json_by_paths(
    spark: SparkSession,
    location: str,
    paths: list[str],
    schema: T.StructType,
    whole_file: bool,
    strict: bool = True,
) -> DataFrame:
    """Bulk-load JSON files under ``location`` into ``schema`` through ``paths``.

    ``whole_file`` reads one document per file (song files); otherwise one
    document per line (log files). The path list is checked before any file
    is read.
    """
    check_paths(paths, schema)
    text = read_json_text(spark, location, whole_file)
    return staged_rows(text, "body" if whole_file else "line", paths, schema, strict)


# -- the two staging loads -------------------------------------------------------------
def stage_events(lines: DataFrame, paths: list[str], strict: bool = True, text_col: str = "line") -> DataFrame:
    """Activity log lines -> 18 typed staging-event columns."""
    return staged_rows(lines, text_col, paths, STAGING_EVENTS, strict)


def stage_songs(files: DataFrame, paths: list[str], strict: bool = True, text_col: str = "body") -> DataFrame:
    """Whole song files -> 10 typed staging-song columns."""
    return staged_rows(files, text_col, paths, STAGING_SONGS, strict)


def validate_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    return rejections(lines, "line", paths, STAGING_EVENTS, ["file", "line_no"])


def validate_song_files(files: DataFrame, paths: list[str]) -> DataFrame:
    return rejections(files, "body", paths, STAGING_SONGS, ["path"])


def stage_events_with_quarantine(lines: DataFrame, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    return split_good_bad(lines, "line", paths, STAGING_EVENTS, ["file", "line_no"])


def stage_songs_with_quarantine(files: DataFrame, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    return split_good_bad(files, "body", paths, STAGING_SONGS, ["path"])
