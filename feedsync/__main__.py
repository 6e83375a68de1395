"""Run one job over a delivery folder from the command line.

    python -m feedsync sync_all_datasets /data/delivery --out /data/reports/run
    python -m feedsync sync_all_datasets /data/delivery --store /data/unified
    python -m feedsync sync_diff_preview /data/delivery --show 20

Jobs are the functions of ``feedsync.plans`` that take (spark, data_dir).
The result is written as Parquet to ``--out``, or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from feedsync.plans import estimates, files, jobs, reports, rerun, stations, steps
from feedsync.session import build_session

MODULES = (jobs, steps, reports, files, estimates, rerun, stations)


def available() -> dict[str, object]:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="feedsync", description="Run a feedsync job over a delivery folder.")
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each table of the delivery")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--work-dir", help="shared folder for written tables, when the cluster names none")
    parser.add_argument("--store", help="lasting folder of tables the job continues from, for jobs that take one")
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    options = {}
    if args.store:
        if "store_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --store")
        options["store_dir"] = args.store
    spark = build_session(args.master, checkpoint_dir=args.work_dir)
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
