"""Run a job from the command line.

    python -m emporium list
    python -m emporium run refresh_warehouse --source /data/raw
    python -m emporium run seller_performance --source /data/raw --output /data/reports/sellers

``run`` shows the first rows of the job's result, or writes the whole result
as Parquet to ``--output``.  The session comes from ``spark-submit`` when
launched that way, or is a local one.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import emporium.jobs
from pyspark.sql import SparkSession


def available_jobs() -> dict:
    jobs = {}
    for mod in pkgutil.iter_modules(emporium.jobs.__path__):
        module = importlib.import_module(f"emporium.jobs.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


_DOC_SOURCES = (
    "emporium.plans.checks",
    "emporium.plans.silver",
    "emporium.plans.gold",
    "emporium.plans.analytics",
    "emporium.plans.reports",
    "emporium.plans.validation",
    "emporium.plans.warehouse",
    "emporium.operators.profile",
)


def purpose(name: str, fn) -> str:
    """First docstring line of the job, or of the library function it wraps."""
    doc = fn.__doc__
    if not doc:
        for module_name in _DOC_SOURCES:
            target = getattr(importlib.import_module(module_name), name, None)
            if callable(target) and target.__doc__:
                doc = target.__doc__
                break
    return (doc or "").strip().splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emporium")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the raw feeds as <name>.parquet")
    run.add_argument("--output", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        width = max(map(len, jobs))
        for name in sorted(jobs):
            print(f"{name:<{width}}  {purpose(name, jobs[name])}".rstrip())
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    active = SparkSession.getActiveSession()
    if active is None:
        from emporium.session import local_session

        active = local_session()
    result = jobs[args.job](active, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
