"""Run one job from the command line and save its result as Parquet.

    python -m tradelens JOB ROOT OUT          # e.g. python -m tradelens orders.daily_item_demand /data/mkt /out/demand
    python -m tradelens --list                # the available jobs

JOB is ``<module>.<function>`` of ``tradelens.plans``; ROOT holds the input
tables as ``<name>.parquet``; OUT must not exist yet.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import tradelens.plans


def jobs() -> dict[str, object]:
    """Every public function of ``tradelens.plans`` taking exactly (spark, root)."""
    found = {}
    for info in pkgutil.iter_modules(tradelens.plans.__path__):
        module = importlib.import_module(f"tradelens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if argv[:1] == ["--list"]:
        for name, fn in sorted(available.items()):
            print(f"{name:50s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__, file=sys.stderr)
        return 2
    job, root, out = argv
    spark = SparkSession.builder.appName(f"tradelens {job}").getOrCreate()
    available[job](spark, root).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
