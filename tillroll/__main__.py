"""Run one job from the command line.

    python -m tillroll top_products /data/shop --show 20
    python -m tillroll load_dataset /data/shop
    python -m tillroll sku_sales /data/shop --output /data/reports/sku_sales

The session uses the settings of ``tillroll.session`` where the cluster has
not set them; ``spark.checkpoint.dir`` must name a shared folder for jobs
that write tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder with the raw_* and api_pages Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)
    spark = session(f"tillroll-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
