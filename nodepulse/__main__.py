"""Command line: run one report or job over a folder of input tables.

A report writes its result to a new folder.  A job writes to the tables of a
warehouse folder, at a chosen time and for a chosen tenant:

    spark-submit -m nodepulse node_health_snapshot /data/monitoring /data/out/node_health
    python -m nodepulse run-node_health /data/monitoring /data/warehouse --as-of "2026-03-02 12:00:00"
    python -m nodepulse run-period /data/monitoring /data/warehouse --since "2026-03-02 00:00:00" --as-of "2026-03-03 06:00:00"
    python -m nodepulse import-reviews /data/monitoring /data/warehouse --file /data/reviews.txt
    python -m nodepulse --list
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from nodepulse import jobs
from nodepulse.config import RunConfig
from nodepulse.plans import pipelines, schedule
from nodepulse.plans.pipelines import SNAPSHOTS, Warehouse
from nodepulse.session import build_session, configure
from nodepulse.sources.tables import Tables


def _period(t: Tables, wh: Warehouse, cfg: RunConfig, args: argparse.Namespace) -> dict:
    report = schedule.run_period(t, cfg, wh, args.since, cfg.as_of)
    return {r["job"]: r["count"] for r in report.groupBy("job").count().collect()}


def _reconciled(t: Tables, wh: Warehouse, cfg: RunConfig, args: argparse.Namespace) -> dict:
    out = wh.path("export", f"reviews-{pipelines.run_key(cfg.as_of)[1]}")
    return {r["revision"]: r["rows"] for r in pipelines.run_reconcile_job(t, out).collect()}


# Each returns its counters.
JOBS: dict[str, Callable[[Tables, Warehouse, RunConfig, argparse.Namespace], dict]] = {
    **{f"run-{name}": lambda t, wh, cfg, args, name=name: pipelines.run_snapshot_job(t, cfg, wh, name) for name in SNAPSHOTS},
    "run-tickets": lambda t, wh, cfg, args: pipelines.run_ticket_job(t, cfg, wh),
    "run-period": _period,
    "run-leads": lambda t, wh, cfg, args: {"rows": pipelines.run_leads_job(t, wh)},
    "run-reconcile": _reconciled,
    "import-reviews": lambda t, wh, cfg, args: pipelines.import_review_file(t.spark, args.file, t.bp_master, wh),
}


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nodepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="report or job name")
    parser.add_argument("tables", nargs="?", help="folder with one Parquet dataset per input table")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the available names")
    parser.add_argument("--as-of", default=RunConfig.as_of, help="run time of a job, or end of a period, local wall clock")
    parser.add_argument("--since", help="start of a period")
    parser.add_argument("--tenant", default=RunConfig.tenant, help="tenant of a job")
    parser.add_argument("--file", help="review file to import")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        print("\n".join(sorted([*names, *JOBS])))
        return
    if args.job not in {*names, *JOBS} or not args.tables or not args.output:
        parser.error("give a known job name, an input folder and an output folder")
    if (args.job == "run-period" and not args.since) or (args.job == "import-reviews" and not args.file):
        parser.error("run-period needs --since, and import-reviews --file")
    spark = configure(build_session(app=f"nodepulse-{args.job}"))
    if args.job in JOBS:
        cfg = RunConfig(as_of=args.as_of, tenant=args.tenant)
        print(JOBS[args.job](Tables(spark, args.tables), Warehouse(spark, args.output), cfg, args))
        return
    names[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
