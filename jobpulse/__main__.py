"""Run one job from the command line.

    spark-submit -m jobpulse <job> <tables_dir> [--out PATH]
    python -m jobpulse <job> <tables_dir> [--out PATH]

``tables_dir`` holds the tables as ``<name>.parquet``.  The jobs of
``plans.maintenance`` change them in place; all others only read them.  The
result is written as Parquet to ``--out`` or, without it, a few rows are
printed.  ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobpulse.plans import catalog, maintenance

PRINTED_ROWS = 20


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: fn
        for module in (catalog, maintenance)
        for name, fn in sorted(vars(module).items())
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobpulse", description="Run one jobpulse job over a folder of tables.")
    parser.add_argument("job", choices=list(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"jobpulse-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(PRINTED_ROWS, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
