"""Command-line interface for running a single job with a site's settings files."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cohort_courier.errors import CourierError
from cohort_courier.plans import (
    cohorts,
    extracts,
    files,
    privacy,
    publishing,
    quality,
    statements,
    submissions,
    upkeep,
)
from cohort_courier.session import start_session
from cohort_courier.settings import load_settings
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import temporary_tables
from cohort_courier.streaming import cohorts as streamed_cohorts
from cohort_courier.streaming import exports as streamed_exports

log = logging.getLogger("cohort_courier")

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' jobs by name: functions whose first parameters are spark, source and settings."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "source", "settings"]
    }


_JOBS_BY_CATEGORY = {
    "whole submissions": _discover_jobs(submissions, publishing),
    "parts of a submission": _discover_jobs(extracts, statements),
    "delivered files": _discover_jobs(files),
    "the cohort": _discover_jobs(cohorts),
    "data quality": _discover_jobs(quality),
    "privacy": _discover_jobs(privacy),
    "between submissions": _discover_jobs(upkeep, streamed_exports, streamed_cohorts),
}
JOBS = {name: job for jobs in _JOBS_BY_CATEGORY.values() for name, job in jobs.items()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code, which is 0 only if every step succeeded."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job_kwargs = {"table": args.table} if args.table else {}
    try:
        inspect.signature(JOBS[args.job]).bind(
            "spark", "source", "settings", **job_kwargs
        )
    except TypeError:
        parser.error(f"{args.job} {'takes no' if job_kwargs else 'needs'} --table")

    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        _run_job(args, job_kwargs)
    except (CourierError, OSError) as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    log.info("%s finished after %.0f seconds", args.job, time.monotonic() - start_time)
    return 0


def _run_job(args: argparse.Namespace, job_kwargs: dict[str, str]) -> None:
    settings = load_settings(*args.settings)
    spark = start_session(f"cohort-courier {args.job}")
    if args.report and Storage(spark).exists(args.report):
        raise FileExistsError(f"{args.report} exists, and a report replaces nothing")
    with temporary_tables(spark):
        report_df = JOBS[args.job](spark, args.source, settings, **job_kwargs)
        if args.report:
            report_df.write.parquet(args.report)
            report_df = spark.read.parquet(args.report)
        if args.show:
            report_df.show(args.show, truncate=60)
        if args.fail_if and (violation_count := report_df.filter(args.fail_if).count()):
            raise CourierError(
                f"{args.fail_if} holds for {violation_count} of the report's rows"
            )
        if not (args.report or args.show or args.fail_if):
            log.info(
                "the job's report is discarded; ask for it with --report, --show or --fail-if"
            )


def _build_parser() -> argparse.ArgumentParser:
    help_lines = []
    for category, jobs in _JOBS_BY_CATEGORY.items():
        help_lines.append(f"\n{category}:")
        help_lines += [
            f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs.items()
        ]
    parser = argparse.ArgumentParser(
        prog="cohort-courier",
        description="Prepare, check and deliver de-identified OMOP cohort submissions.",
        epilog="\n".join(help_lines).lstrip(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "settings",
        nargs="+",
        metavar="SETTINGS",
        help="TOML or YAML files; later ones override",
    )
    parser.add_argument(
        "--source", help="the tables' location, instead of source.location"
    )
    parser.add_argument("--table", help="the table, for a job that works on any one")
    parser.add_argument(
        "--report",
        metavar="FOLDER",
        help="store the job's report as Parquet in this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="print the report's first rows, patient data included",
    )
    parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with 1 if a row of the report meets this SQL",
    )
    parser.add_argument("--log-file", help="log to this file instead of the terminal")
    return parser
