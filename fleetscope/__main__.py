"""Run one fleet job from the command line.

    python -m fleetscope list
    python -m fleetscope <job> <fleet folder> [--master local[8]] [--show 20] [--out path] [--store path]

``<job>`` is any job of ``fleetscope.plans`` (for example
``patch_snapshot_refresh``, ``health_scorecard``, ``client_metrics_collect``);
its result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetscope.plans import (agents, collectors, dashboard, deployments, health, inventory, maintenance,
                              patching, streams, trends)
from fleetscope.session import build_session

_MODULES = (patching, health, inventory, deployments, maintenance, agents, collectors, dashboard, streams, trends)


def jobs() -> dict:
    """Every job function of a session and a fleet folder, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "fleet_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("fleet_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead")
    parser.add_argument("--store", default=None, help="lasting folder of the job's stored tables and stream state")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.fleet_dir:
        parser.error(f"unknown job {args.job!r} or missing fleet folder; try 'list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.fleet_dir, **({"store": args.store} if args.store else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
