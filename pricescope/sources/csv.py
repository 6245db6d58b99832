"""The published store CSV: records split into cells with built-in expressions.

Cells are separated by commas; a cell wrapped in double quotes may hold
commas and line breaks, and a doubled quote inside it stands for one quote.
Splitting uses one regular expression per record, so parsing stays inside
generated code and scales with the number of records.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One cell after its comma: a quoted cell (doubled quotes inside) or a run of
# non-commas. Possessive repeats keep very long quoted cells off the stack.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
BYTE_ORDER_MARK = "﻿"


def split_cells(record: Column) -> Column:
    """The record's cells as an array of raw cell texts, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's outer quotes and undouble its inner ones; other cells unchanged."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.regexp_replace(cell.substr(F.lit(2), F.length(cell) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def parse_records(records: DataFrame, header: list[str], key: str = "line_no", text: str = "line") -> DataFrame:
    """Cells of each record as text columns named by ``header``.

    Cell text is kept exactly: empty cells are empty strings, cells beyond
    the header are dropped and missing trailing cells are NULL.
    """
    cells = records.select(key, split_cells(F.col(text)).alias("_cells"))
    return cells.select(F.col(key), *[unquote(F.get(F.col("_cells"), i)).alias(n) for i, n in enumerate(header)])


def header_names(header_record: str) -> list[str]:
    """Column names of a header record, byte order mark removed."""
    return next(csv.reader([header_record.lstrip(BYTE_ORDER_MARK)]))


def read_csv_lines(lines: DataFrame, key: str = "line_no", text: str = "line") -> DataFrame:
    """Parse a table of CSV records (one record per row, the first by ``key`` the header).

    Only the header record is brought to the driver, to name the columns.
    """
    first = lines.orderBy(key).select(key, text).limit(1).collect()
    if not first:
        raise ValueError("the CSV has no header record")
    header_key, header_record = first[0][0], first[0][1]
    header = header_names(header_record)
    return parse_records(lines.filter(F.col(key) != F.lit(header_key)), header, key, text)


def read_store_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header, an optional byte order mark and doubled quotes; all cells text.

    Spark's reader splits files in parallel; ``multiline`` lets quoted cells
    hold line breaks (each file is then read by one task). Empty cells come
    back as NULL from Spark's reader.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .csv(path)
    )
