"""Column expressions that turn JSON text into typed staging values.

A document is parsed once into a VARIANT. Each target column reads one
JSON path from it and converts the value with the bulk-load rules:

* a missing key or JSON null gives NULL; extra keys are ignored;
* string columns take a JSON string unchanged and other scalars as their text in the document;
* integer columns take a number or numeric string without a fraction
  (``1.74E12`` and ``1740000000000.0`` are fine); ``""`` gives NULL;
* decimal columns round the number half away from zero to their scale and
  reject values with too many integer digits; ``""`` gives NULL;
* objects and arrays are never a valid column value.

Every conversion yields the value and a flag saying the value is bad.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sentinel closes the wrapped document, so text after the first JSON value
# (a second object, trailing junk) leaves the sentinel unparsed and fails.
_SENTINEL = "\\u0000end-of-document"


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_document(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL."""
    wrapped = F.concat(F.lit("["), text, F.lit('\n,"' + _SENTINEL + '"]'))
    w = F.try_parse_json(wrapped)
    items = F.try_variant_get(w, "$", "array<variant>")
    closed = F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL.replace("\\u0000", "\u0000"))
    is_object = F.regexp_like(text, F.lit(r"^\s*\{"))
    ok = (F.size(items) == 2) & closed & is_object
    return F.when(ok, F.variant_get(w, "$[0]", "variant"))


def is_blank(text: Column) -> Column:
    """Empty or only white space (NULL text counts as blank)."""
    return F.coalesce(F.regexp_like(text, F.lit(r"^\s*$")), F.lit(True))


@dataclass(frozen=True)
class Converted:
    value: Column
    bad: Column


_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_kind(raw: Column) -> Column:
    """Type name of a VARIANT value ('STRING', 'BIGINT', 'DECIMAL(p,s)', 'OBJECT<...>', 'VOID', ...)."""
    return F.schema_of_variant(raw)


def variant_text(raw: Column) -> Column:
    """A scalar VARIANT value as text (a string unchanged, a number as its digits)."""
    return F.try_variant_get(raw, "$", "string")


# From the last number on: anything but digits and signs, whole strings included, then the next number.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def numbers_as_text(document: Column) -> Column:
    """A JSON document with each number outside its strings turned into a string, digit by digit as written."""
    return F.regexp_replace(document, F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))


def is_numeric_kind(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def convert(kind: Column, text: Column, dtype: T.DataType) -> Converted:
    """Convert a value given by its ``variant_kind`` and ``variant_text`` to ``dtype``.

    ``kind`` is NULL when the key is missing and 'VOID' for a JSON null.
    """
    present = kind.isNotNull() & (kind != F.lit("VOID"))
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    if isinstance(dtype, T.StringType):
        bad = present & nested
        return Converted(F.when(present & ~nested, text), F.coalesce(bad, F.lit(False)))
    empty = (kind == F.lit("STRING")) & (text == F.lit(""))
    usable = is_numeric_kind(kind) | (kind == F.lit("STRING"))
    wanted = present & ~empty
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        number = text.try_cast("decimal(38,18)")
        whole = number.try_cast(dtype.simpleString())
        ok = usable & (number == F.floor(number)) & whole.isNotNull()
    elif isinstance(dtype, T.DecimalType):
        number = text.try_cast(f"decimal(38,{38 - (dtype.precision - dtype.scale)})")
        whole = number.try_cast(dtype.simpleString())
        ok = usable & whole.isNotNull()
    else:
        raise TypeError(f"unsupported staging type {dtype}")
    bad = F.coalesce(wanted & ~ok, F.lit(False))
    return Converted(F.when(wanted & ok, whole), bad)


def json_path_literal(path: str) -> str:
    """Normalise a path such as ``$['firstName']`` for VARIANT extraction."""
    return path.strip()
