"""Run one job from the command line.

    python -m capspark capacity_kpis /data/capacity --show 20
    python -m capspark capacity_trend /data/capacity --output /shared/out/trend
    python -m capspark import_csv_uploads /data/capacity --store /shared/capacity/store

The job name is any ``run_<name>`` function of the ``capspark.plans`` modules;
its result is shown or written as Parquet (a new folder; an existing one is an error).
"""

from __future__ import annotations

import argparse
import inspect

from capspark.plans import capacity, changes, ingestion, ledger_reports, maintenance, reconciliation, streams, trends, updates
from capspark.session import build_session

MODULES = (capacity, changes, trends, ledger_reports, reconciliation, ingestion, maintenance, streams, updates)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="capspark", description="Run a capacity analytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet for each capacity table")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--store", help="folder of a lasting ledger store, for jobs that add to the ledger")
    args = parser.parse_args(argv)
    job = available[args.job]
    if args.store and "store_folder" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} adds nothing to a ledger store")
    spark = build_session(args.master)
    result = job(spark, args.folder, **({"store_folder": args.store} if args.store else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
