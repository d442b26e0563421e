"""Run one job from the command line.

    python -m larder JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from larder import jobs
from larder.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m larder", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("source_dir", help="folder holding the source tables")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"larder-{args.job}")
    result = runnable[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
