"""Command line: run one analysis over a folder of star-schema tables.

    python -m orderlens <analysis> <folder> [--output PATH] [--show N] [--master URL] [--input-bytes N]

Without ``--output`` the first ``--show`` rows are printed; with it the result is written as a new
Parquet table at ``PATH`` (which must not exist).  ``--input-bytes`` sizes shuffles and scan splits for
the fact table's size (see :func:`orderlens.session.sizing_conf`).
"""

from __future__ import annotations

import argparse
import inspect

from orderlens import jobs
from orderlens.session import build_session, sizing_conf


def available() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available()
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:44} {doc}")
        return
    parser = argparse.ArgumentParser(
        prog="orderlens", description="Run one orderlens analysis (`--list` prints the analyses)."
    )
    parser.add_argument("analysis", metavar="ANALYSIS", help="name of the analysis, see --list")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as a new Parquet table here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: the cluster's)")
    parser.add_argument("--input-bytes", type=int, help="size of the fact table on disk, for sizing")
    args = parser.parse_args(argv)
    if args.analysis not in registry:
        parser.error(f"unknown analysis {args.analysis!r}; see --list")

    extra = sizing_conf(args.input_bytes) if args.input_bytes else None
    spark = build_session(master=args.master, extra_conf=extra)
    result = registry[args.analysis](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
