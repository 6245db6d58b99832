"""Every job that has a reference SQL text returns the same rows as DuckDB running it."""

import pytest

from pricescope.plans import diagnostics, exports, ingest, price_history, price_index, price_lists, reference_sql, reference_sql_names, store_map
from tests.conftest import assert_same_rows, duck, scale_dir

JOBS = {
    "sanitize_for_json": exports.sanitize_store_directory,
}
for module in (price_index, diagnostics, store_map, price_lists, exports, ingest, price_history):
    for name in reference_sql_names():
        if name not in JOBS and hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, scale, name):
    tables = scale_dir(scale)
    expected = duck(tables).execute(reference_sql(name)).fetchall()
    result = JOBS[name](spark, tables)
    assert_same_rows(result, expected)
