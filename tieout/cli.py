"""Command-line interface to list jobs, run a batch job or start a streaming job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from tieout.catalog import JOBS, JOBS_BY_AREA, SELF_PUBLISHING_JOBS, STREAMS, Job
from tieout.plans.close import Close, CloseOptions
from tieout.plans.stages import MissingDeliveryError
from tieout.rules import DEFAULT_RULES, Rules
from tieout.runtime import build_session
from tieout.sources.sinks import Output
from tieout.sources.workbooks import LookupSheets


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    command = arguments.pop("command")
    try:
        command(**arguments)
    except (MissingDeliveryError, argparse.ArgumentError) as error:
        parser.exit(2, f"tieout: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tieout", description="Month-end close on Spark.")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs and streams").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser(
        "run", help="run a job", argument_default=argparse.SUPPRESS
    )
    stream = commands.add_parser(
        "stream", help="start a streaming job", argument_default=argparse.SUPPRESS
    )
    run.set_defaults(command=_run_job)
    stream.set_defaults(command=_stream)
    run.add_argument("name", choices=JOBS, metavar="JOB", help="see 'tieout list'")
    stream.add_argument("name", choices=STREAMS)
    for command in (run, stream):
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder of the input tables or files",
        )
        command.add_argument(
            "--output", dest="out_dir", required=True, help="folder for the results"
        )
        command.add_argument(
            "--rules",
            type=_rules,
            metavar="FILE",
            help="JSON file that overrides accounting rules",
        )

    run.add_argument(
        "--stages",
        dest="stages_dir",
        help="output folder of an earlier job, whose tables are reused",
    )
    run.add_argument(
        "--last-month",
        type=_parse_month,
        metavar="YYYY-MM",
        help="close as of this month",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print this many rows of the result",
    )
    job_group = run.add_argument_group("options of single jobs")
    job_group.add_argument("--scenario", help="label for the group figures")
    job_group.add_argument(
        "--strict", action="store_true", help="stop if a month lacks a required file"
    )
    job_group.add_argument(
        "--stop-after", metavar="STAGE", help="end the close after this stage"
    )
    job_group.add_argument(
        "--mode",
        choices=["both", "packages", "journals"],
        help="side of the unit ledger to prepare",
    )
    job_group.add_argument(
        "--month", type=_parse_month, metavar="YYYY-MM", help="month to close"
    )
    job_group.add_argument(
        "--top", type=int, help="number of differences per scope and month"
    )
    job_group.add_argument("--points", type=int, help="sample size per unit and year")
    job_group.add_argument(
        "--scope-aliases",
        type=json.loads,
        metavar="JSON",
        help="short name of each scope code",
    )
    job_group.add_argument(
        "--sheets",
        type=_sheets,
        metavar="JSON",
        help="sheet name of each lookup table that has another",
    )
    job_group.add_argument(
        "--table-prefix",
        help="what precedes csv_files and workbook_files in a packed delivery",
    )
    job_group.add_argument(
        "--with-flow-ledger",
        action="store_true",
        help="also hand over the ledger translated by flow",
    )

    stream.add_argument(
        "--landing",
        dest="landing_dir",
        required=True,
        help="folder in which Parquet files land",
    )
    stream.add_argument(
        "--once",
        action="store_true",
        help="work through the files that are there, then stop",
    )
    return parser


def _list_jobs() -> None:
    lines = []
    for area, jobs in {**JOBS_BY_AREA, "streams": STREAMS}.items():
        lines += [
            area,
            *(
                f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            ),
        ]
    print("\n".join(lines))


def _run_job(name: str, data_dir: str, out_dir: str, show: int, **options) -> None:
    job = JOBS[name]
    accepted_params = _get_job_parameters(job)
    if unknown_options := sorted(options.keys() - accepted_params):
        raise argparse.ArgumentError(
            None, f"{name} has no use for: {', '.join(unknown_options)}"
        )
    spark = build_session()
    if "out_dir" in accepted_params:
        options["out_dir"] = out_dir
    result = job(spark, data_dir, **options)
    if name not in SELF_PUBLISHING_JOBS:
        result = Output(spark, out_dir).report(name, result)
    if show:
        result.show(show, truncate=40)


def _stream(
    name: str,
    data_dir: str,
    out_dir: str,
    landing_dir: str,
    once: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> None:
    spark = build_session()
    job = STREAMS[name](Close(spark, data_dir, rules=rules), out_dir)
    if once:
        job.catch_up(landing_dir)
    else:
        job.start(landing_dir)
        spark.streams.awaitAnyTermination()


def _get_job_parameters(job: Job) -> set[str]:
    names = set(inspect.signature(job).parameters)
    return names | CloseOptions.__annotations__.keys() if "options" in names else names


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _sheets(text: str) -> LookupSheets:
    return LookupSheets(**json.loads(text))


def _rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))
