"""Run a job from the command line.

    python -m pricescope store_price_index /data/tables --output /data/published
    python -m pricescope publish_snapshot /data/tables --output /data/site --param upload_date=2026-01-01

The job's result is written as Parquet under ``<output>/<job>/result`` (or
shown when ``--show`` is given). Jobs that publish files write those under
``--output`` as well.
"""

from __future__ import annotations

import argparse
import inspect

from pricescope.plans import diagnostics, exports, ingest, price_index, price_lists, published_files, store_map
from pricescope.session import RECOMMENDED_CONF

MODULES = (price_index, diagnostics, store_map, price_lists, exports, published_files, ingest)


def available_jobs() -> dict:
    """Every job function of the plans modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def _value(text: str, annotation: str):
    """A parameter's text as the job declares it; text that may stand for text stays text."""
    kinds = {kind.strip() for kind in str(annotation).split("|")}
    if "str" in kinds:
        return text
    if "bool" in kinds:
        return text.lower() in ("true", "1", "yes")
    return int(text) if "int" in kinds else float(text) if "float" in kinds else text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m pricescope", description="Run a pricescope job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding one Parquet table per input")
    parser.add_argument("--output", help="folder for published files and the job's result")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", action="store_true", help="print the result instead of writing it")
    args = parser.parse_args(argv)
    if not args.output and not args.show:
        parser.error("give --output, or --show to print the first rows")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"pricescope-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    fn = jobs[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    declared = inspect.signature(fn).parameters
    unknown = sorted(set(kwargs) - set(declared))
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    kwargs = {k: _value(v, declared[k].annotation) for k, v in kwargs.items()}
    if "output_dir" in declared and args.output:
        kwargs["output_dir"] = args.output
    result = fn(spark, args.tables_dir, **kwargs)
    if args.show:
        result = result.cache()
        result.show(50, truncate=False)
        print(f"{result.count()} rows in total")
    else:
        result.write.mode("errorifexists").parquet(f"{args.output.rstrip('/')}/{args.job}/result")


if __name__ == "__main__":
    main()
