"""Run one query over a folder of Parquet tables and print its first rows.

    python -m tradestat transactions_per_year /data/trade --show 20
    python -m tradestat --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradestat import run


def available() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(run, inspect.isfunction):
        if fn.__module__ == run.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradestat", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        width = max(len(n) for n in available())
        try:
            for name in available():
                doc = (getattr(run, name).__doc__ or "").strip().split("\n")[0]
                print(f"{name:<{width}}  {doc}")
        except BrokenPipeError:
            pass
        return 0
    if args.query not in available() or not args.folder:
        parser.error("give a query from --list and a folder")
    from tradestat.session import build_session

    spark = build_session(args.master)
    result = getattr(run, args.query)(spark, args.folder)
    result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
