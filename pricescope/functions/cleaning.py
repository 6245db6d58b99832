"""Cleaning of spreadsheet text and preparation of values for strict JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricescope.functions.geo import finite

# Cell texts a spreadsheet uses for a missing value, compared in any letter case.
NULL_PLACEHOLDERS = ("", "NULL", "NAN")

# A decimal number with a dot: optional sign, digits with exactly one dot, optional exponent.
DOTTED_NUMBER = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole numbers: ASCII digits after at most one minus sign.
WHOLE_NUMBER = r"^-?[0-9]+\z"
# Any decimal number, dot optional, or one of the words for NaN and infinity.
ANY_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"


def null_placeholder(c: Column) -> Column:
    """The cell, or NULL when it is empty, ``NULL`` or ``NaN`` in any letter case; nothing is trimmed."""
    return F.when(~F.upper(c).isin(list(NULL_PLACEHOLDERS)), c)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Apply ``null_placeholder`` to every text column, keeping the others as they are."""
    return df.select(
        *[
            null_placeholder(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cell_kind(cell: Column) -> Column:
    """``null``, ``float``, ``integer`` or ``text`` for a normalized cell.

    A dotted number that overflows to infinity is ``null``; a whole number
    beyond 64 bits stays ``text``.
    """
    as_float = cell.try_cast("double")
    as_long = cell.try_cast("long")
    return (
        F.when(cell.isNull(), "null")
        .when(cell.rlike(DOTTED_NUMBER) & as_float.isNotNull(), F.when(finite(as_float), "float").otherwise("null"))
        .when(cell.rlike(WHOLE_NUMBER) & as_long.isNotNull(), "integer")
        .otherwise("text")
    )


def typed_cells(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``(key, column)`` with the cell's kind and exactly one typed value (none for ``null``)."""
    long = df.select(key, *columns).unpivot([key], columns, "column_name", "_cell")
    cell = F.col("_cell")
    kind = cell_kind(cell)
    with_kind = long.withColumn("kind", kind)
    k = F.col("kind")
    return with_kind.select(
        key,
        "column_name",
        "kind",
        F.when(k == "integer", cell.try_cast("long")).alias("int_value"),
        F.when(k == "float", cell.try_cast("double")).alias("float_value"),
        F.when(k == "text", cell).alias("text_value"),
    )


def typed_variant(cell: Column) -> Column:
    """The cell as a variant of its inferred kind: NULL, integer, double or text."""
    kind = cell_kind(cell)
    return (
        F.when(kind == "integer", cell.try_cast("long").cast("variant"))
        .when(kind == "float", cell.try_cast("double").cast("variant"))
        .when(kind == "text", cell.cast("variant"))
    )


def coordinate_text_reason(c: Column) -> Column:
    """Problem of a coordinate cell as text: ``missing``, ``unparseable`` or ``non_finite``; NULL if fine."""
    as_double = c.try_cast("double")
    return (
        F.when(c.isNull() | (c == ""), "missing")
        .when(~c.rlike(ANY_NUMBER) | as_double.isNull(), "unparseable")
        .when(~finite(as_double), "non_finite")
    )


def _sanitize(c: Column, dtype: T.DataType, decimals_as_text: bool) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(finite(c), c)
    if isinstance(dtype, T.DecimalType):
        return c.cast("string") if decimals_as_text else c
    if isinstance(dtype, (T.StringType, T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c
    if isinstance(dtype, T.StructType):
        return F.struct(*[_sanitize(c[f.name], f.dataType, decimals_as_text).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _sanitize(e, dtype.elementType, decimals_as_text))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: _sanitize(v, dtype.valueType, decimals_as_text))
    return c.cast("string")


def sanitize_for_json(df: DataFrame, decimals_as_text: bool = False) -> DataFrame:
    """Make every value safe for strict JSON.

    NaN and infinities become NULL, at any depth of structs, arrays and maps.
    Decimals stay numbers unless ``decimals_as_text``; dates, timestamps and
    other types without a JSON form become text.
    """
    return df.select(
        *[
            F.when(F.col(f.name).isNotNull(), _sanitize(F.col(f.name), f.dataType, decimals_as_text)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
            else _sanitize(F.col(f.name), f.dataType, decimals_as_text).alias(f.name)
            for f in df.schema.fields
        ]
    )
