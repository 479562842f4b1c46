"""Run one query from the command line.

    python -m ridestream top_routes_tumbling /data/trips --show 20
    python -m ridestream cell_tip_record /data/trips --out /results/cell_tips

``--out`` writes the result as a new run folder below the given folder (see
:mod:`ridestream.sources.sinks`); ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from ridestream import jobs
from ridestream.session import build_session
from ridestream.sources import sinks


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridestream", description="Run one ridestream query.")
    parser.add_argument("query", choices=job_names())
    parser.add_argument("data_dir", help="folder of the Parquet tables taxi_trips, trip_lines, trip_files")
    parser.add_argument("--out", help="write the result as a new run below this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session(f"ridestream-{args.query}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out:
        run = sinks.new_run(args.out)
        result.write.mode("errorifexists").parquet(run)
        print(run)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
