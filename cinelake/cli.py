"""Command line: run one job or report over a table folder.

    python -m cinelake.cli full_refresh /data/catalog
    python -m cinelake.cli genre_film_counts /data/catalog --output /data/reports/genres

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinelake.plans import catalog, dump, jobs, landing, reports


def available() -> dict:
    """Every public ``(spark, folder)`` query of the modules with jobs and reports."""
    found = {}
    for module in (reports, landing, jobs, dump, catalog):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("folder", help="folder holding the film tables as Parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cinelake-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
