"""Command-line interface for running batch jobs, streaming services and reports."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from wardwatch.catalog import JOBS, REPORTS, SERVICES, compute_report, start_services
from wardwatch.deployment import Deployment
from wardwatch.session import build_session, create_local_session
from wardwatch.settings import Settings
from wardwatch.sources.tables import list_input_tables
from wardwatch.streaming.service import await_all

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardwatch").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardwatch", description="Health-event monitoring on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help=_docstring_summary(_list_tasks)).set_defaults(
        command=_list_tasks
    )

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine alone"
        )
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--settings", metavar="FILE", help="the deployment's TOML file"
        )
        source.add_argument(
            "--data",
            metavar="FOLDER",
            help="Parquet tables for a trial run, which leaves them alone",
        )
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="overrides the run_time setting"
    )

    serve_parser = add_command("serve", _run_services)
    serve_parser.add_argument(
        "services", choices=SERVICES, nargs="+", metavar="SERVICE"
    )
    serve_parser.add_argument(
        "--drain", action="store_true", help="stop after the input that is there now"
    )

    report_parser = add_command("report", _run_report)
    report_parser.add_argument("report", choices=REPORTS, metavar="REPORT")
    report_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )
    return parser


def _list_tasks(_: argparse.Namespace) -> None:
    """List the jobs, services and reports."""
    for title, functions in {
        "Jobs": JOBS,
        "Services": SERVICES,
        "Reports": REPORTS,
    }.items():
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:24}{_docstring_summary(function)}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one batch job."""
    JOBS[arguments.job](
        _create_deployment(arguments, arguments.job, run_time=arguments.run_time)
    ).show()


def _run_services(arguments: argparse.Namespace) -> None:
    """Run streaming services until they are interrupted."""
    deployment = _create_deployment(
        arguments, "-".join(arguments.services), drain=arguments.drain
    )
    interrupted = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: interrupted.set())
    await_all(
        *start_services(arguments.services, deployment), should_stop=interrupted.is_set
    )
    logger.info("stopped; the next start resumes from the checkpoints")


def _run_report(arguments: argparse.Namespace) -> None:
    """Compute one report."""
    report_df = compute_report(
        arguments.report, _create_deployment(arguments, arguments.report)
    )
    if arguments.output:
        report_df.write.parquet(arguments.output)
    else:
        report_df.show()


def _create_deployment(
    arguments: argparse.Namespace, task_name: str, **overrides: object
) -> Deployment:
    """Start a Spark session and build a deployment from ``--settings`` or ``--data``, applying truthy ``overrides``."""
    settings = Settings.from_file(arguments.settings) if arguments.settings else None
    app_name = f"wardwatch-{task_name}"
    spark = (
        create_local_session(app_name, arguments.local)
        if arguments.local
        else build_session(app_name)
    )
    if settings is None:
        settings = Deployment.scratch(
            spark, arguments.data, *list_input_tables(spark, arguments.data)
        ).settings
        logger.info("this trial writes to %s", settings.output_dir)
    return Deployment(
        spark,
        replace(
            settings,
            **{setting: value for setting, value in overrides.items() if value},
        ),
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
