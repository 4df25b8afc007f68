"""Run one job from the command line.

    python -m cardwatch JOB TABLES_FOLDER [--output PATH] [--show N] [--local CORES]

Without `--local` the session comes from the environment (for example
`spark-submit` on a cluster). With `--output` the result is written as Parquet,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cardwatch.plans import cards, messages, models, streams, transactions
from cardwatch.session import local_session

PLAN_MODULES = [transactions, cards, messages, models, streams]


def jobs() -> dict:
    """Every job function `(spark, tables_folder)` of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_tables = [p.name for p in params[:2]] in (["spark", "folder"], ["spark", "tables"])
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = "DataFrame" in str(signature.return_annotation)
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and rest_optional and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cardwatch", description="Run one cardwatch job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--local", type=int, help="run a local session with this many cores")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.local) if args.local else SparkSession.builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
