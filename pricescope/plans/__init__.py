"""Jobs: each takes a Spark session and the folder of input tables.

Every job reads the tables it needs with their declared schemas, runs the
operators of ``pricescope.operators`` and returns a DataFrame. Jobs that
publish files also write them, under ``output_dir`` when given and otherwise
under the session's output folder (see ``pricescope.session.output_root``).

Some jobs have a reference SQL text beside them (``<job>.sql``), written for
DuckDB over views named after the input tables; the tests compare the job
with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a job, read from ``pricescope/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
