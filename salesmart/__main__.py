"""Run one job over a data folder: python -m salesmart JOB DATA_DIR [--show N] [--out PATH]."""

from __future__ import annotations

import argparse

from salesmart.plans.catalog import JOBS
from salesmart.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the Parquet tables, one per table name")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args()
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
