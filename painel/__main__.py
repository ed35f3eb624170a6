"""Run one query over a table folder.

    python -m painel <query> <folder> [--show N] [--out PATH]

``--out`` writes the result as Parquet; otherwise the first rows are shown.
``python -m painel --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="painel", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.folder:
        parser.error("give a query name (see --list) and a table folder")
    spark = SparkSession.builder.appName(f"painel-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
