"""Run one analysis from the command line.

    python -m cobalt trips.route_tips /data/taxi --output /results/route_tips
    spark-submit --py-files cobalt.zip cobalt/__main__.py graph.pagerank /data/taxi --show 20

The job is ``<module>.<function>`` from ``cobalt.plans`` (``trips``, ``ledger``, ``graph``,
``streams``), called with the session and the input folder. The result is written as Parquet to
``--output`` (the write fails if it exists) or shown on standard output.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = ("trips", "ledger", "graph", "streams")


def available_jobs() -> list[str]:
    """Every public analysis ``module.function`` that takes ``(spark, base)``."""
    jobs = []
    for module_name in MODULES:
        module = importlib.import_module(f"cobalt.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                jobs.append(f"{module_name}.{name}")
    return sorted(jobs)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cobalt", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, or 'list' to print the available jobs")
    parser.add_argument("base", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(available_jobs()))
        return
    if args.job not in available_jobs() or not args.base:
        parser.error(f"unknown job {args.job!r} or missing input folder; run 'python -m cobalt list'")
    module_name, fn_name = args.job.split(".")
    fn = getattr(importlib.import_module(f"cobalt.plans.{module_name}"), fn_name)
    spark = SparkSession.builder.appName(f"cobalt {args.job}").getOrCreate()
    result = fn(spark, args.base)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
