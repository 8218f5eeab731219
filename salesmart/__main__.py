"""Run one job from the command line and show or save its result.

    python -m salesmart JOB FOLDER [--show N | --output PATH]
    python -m salesmart --list

JOB is any function of :mod:`salesmart.catalog` taking (session, folder),
for example ``clean_orders``, ``full_refresh`` or ``monthly_revenue``.
FOLDER holds the input Parquet tables. With ``--output`` the result is
written as Parquet instead of shown.
"""

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from salesmart import catalog


def jobs() -> list[str]:
    """Names of the runnable jobs."""
    names = []
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        sig = inspect.signature(fn)
        runnable = list(sig.parameters) == ["spark", "folder"] and sig.return_annotation is DataFrame
        if fn.__module__ == catalog.__name__ and not name.startswith("_") and runnable:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["--list"]:
        for name in jobs():
            print(f"{name:40s} {(getattr(catalog, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    parser = argparse.ArgumentParser(
        prog="python -m salesmart", description=__doc__.splitlines()[0], epilog="--list shows every job."
    )
    parser.add_argument("job", choices=jobs())
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = getattr(catalog, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
