"""Run a job by name: ``python -m emberwick JOB INPUT OUT_DIR``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from emberwick import plans
from emberwick.session import build_session
from emberwick.streaming import flights, inbox, invoices, patients
from emberwick.workspace import write_output_tables

Job = Callable[..., DataFrame]

STREAMING_JOBS = (
    flights.ingest_flights,
    flights.refresh_flight_stats,
    flights.update_flight_stats,
    flights.estimate_flight_stats,
    flights.replay_flights,
    inbox.route_install_requests,
    inbox.score_new_mail,
    invoices.update_invoices,
    patients.monitor_patients,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def batch_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``emberwick.plans``."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(
        *[importlib.import_module(module.name) for module in plan_modules]
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="emberwick",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "source",
        metavar="INPUT",
        help="the folder of tables, or of the files to ingest",
    )
    parser.add_argument(
        "out_dir",
        metavar="OUT_DIR",
        help="where the result, reports and checkpoints go",
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job",
    )
    return parser


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict:
    """Parse ``NAME=VALUE`` pairs into keyword arguments for the job.

    Values are parsed as JSON, falling back to plain strings. If a parameter's default is a dataclass, such as a
    schedule, a JSON object overrides the given fields.
    """
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SystemExit(f"{job.__name__} has no argument {name}")
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        default = parameters[name].default
        kwargs[name] = replace(default, **value) if is_dataclass(default) else value
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job. Batch results are written to ``OUT_DIR/result``; streaming jobs manage their own output tables."""
    jobs = jobs or batch_jobs() | {job.__name__: job for job in STREAMING_JOBS}
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("emberwick").setLevel(logging.INFO)

    job = jobs[args.job]
    output_kwargs = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(
        build_session(args.master),
        args.source,
        **output_kwargs | _parse_job_arguments(job, args.set),
    )
    if job not in STREAMING_JOBS:
        write_output_tables(args.out_dir, result=result)
