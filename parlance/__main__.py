"""Run one job over a folder of tables from the command line.

    python -m parlance dashboard.provider_mix /data/chat
    python -m parlance conversations.conversation_snapshot /data/chat --out /data/snapshot

The first argument names a function in ``parlance.jobs`` as
``<module>.<function>``; without ``--out`` the first rows are printed,
with it the result is written as Parquet to a folder that must not exist.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parlance", description="Run one parlance job over a folder of tables.")
    parser.add_argument("job", help="<module>.<function> in parlance.jobs, e.g. dashboard.provider_mix")
    parser.add_argument("root", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"parlance.jobs.{module_name}"), function_name)

    from parlance.session import build_session

    spark = build_session()
    result = job(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
