"""CSV records and published documents, checked against Python's own csv and json parsers."""

import csv
import json
import math
import re

import pytest

from pricescope.functions.cleaning import normalize_nulls
from pricescope.sources.csv import header_names, read_csv_lines
from tests.conftest import duck

DOTTED = re.compile(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHOLE = re.compile(r"^-?[0-9]+$")
NUMBER = re.compile(r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$")


def python_records(tables):
    rows = duck(tables).execute("SELECT line_no, line FROM store_csv_lines ORDER BY line_no").fetchall()
    header = next(csv.reader([rows[0][1].lstrip("﻿")]))
    out = []
    for line_no, line in rows[1:]:
        cells = next(csv.reader([line]), [""])
        cells = (cells + [None] * len(header))[: len(header)]
        out.append((line_no, *cells))
    return header, out


def test_csv_quoting_cases(spark):
    # Made-up records covering quoting, line breaks, extra and missing cells.
    lines = [
        (0, "﻿a,b,c"),
        (1, 'x,"say ""hi"", then",z'),
        (2, '"multi\nline",,'),
        (3, "only"),
        (4, "1,2,3,4,5"),
        (5, '"",""""'),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r["line_no"]: (r["a"], r["b"], r["c"]) for r in read_csv_lines(df).collect()}
    assert got == {
        1: ("x", 'say "hi", then', "z"),
        2: ("multi\nline", "", ""),
        3: ("only", None, None),
        4: ("1", "2", "3"),
        5: ("", '"', None),
    }
    assert header_names("﻿a,b,c") == ["a", "b", "c"]


def test_normalize_nulls_cases(spark):
    df = spark.createDataFrame([("",), ("NULL",), ("null",), ("nan",), ("NaN",), (" NULL",), ("unknown",), ("0",)], "c string")
    assert [r["c"] for r in normalize_nulls(df).collect()] == [None, None, None, None, None, " NULL", "unknown", "0"]


def python_kind(cell):
    if cell is None:
        return ("null", None, None, None)
    if "." in cell and DOTTED.match(cell):
        v = float(cell)
        return ("null", None, None, None) if math.isinf(v) else ("float", None, v, None)
    if WHOLE.match(cell) and -(2**63) <= int(cell) < 2**63:
        return ("integer", int(cell), None, None)
    return ("text", None, None, cell)


def test_infer_cell_type_cases(spark):
    from pricescope.functions.cleaning import typed_cells

    cells = ["007", "-12", "1.50", "1.0e999", "1e5", "+5", "--5", "inf", "1.5d", "a.b.", "99999999999999999999", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "k long, c string")
    got = {r["k"]: (r["kind"], r["int_value"], r["float_value"], r["text_value"]) for r in typed_cells(df, "k", ["c"]).collect()}
    assert got[0] == ("integer", 7, None, None)
    assert got[1] == ("integer", -12, None, None)
    assert got[2] == ("float", None, 1.5, None)
    assert got[3] == ("null", None, None, None)
    for k in range(4, 11):
        assert got[k] == ("text", None, None, cells[k])
    assert got[11] == ("null", None, None, None)


def python_reason(cell):
    if cell is None or cell == "":
        return "missing"
    if not NUMBER.match(cell):
        return "unparseable"
    v = float(cell)
    return "non_finite" if math.isnan(v) or math.isinf(v) else None


def python_documents(tables):
    rows = duck(tables).execute("SELECT doc_path, body FROM store_doc_files").fetchall()
    return [(path, json.loads(body)) for path, body in rows]


def clean(v):
    return None if isinstance(v, float) and (math.isnan(v) or math.isinf(v)) else v
