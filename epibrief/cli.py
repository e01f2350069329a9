"""Command-line interface to list and run jobs, import CSV exports as feeds, and maintain stored output."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from epibrief.catalog import Job, all_jobs, summary
from epibrief.plans.ingest.csv_import import import_csv_feeds
from epibrief.plans.upkeep.running_totals import get_running_totals_table
from epibrief.session import build_session
from epibrief.settings import Settings
from epibrief.sources.dialects import AUTO, DECIMAL_MARKS, ENCODINGS, Dialect
from epibrief.sources.store import StoredTable, store

_COMMON_PARAMETERS = ("spark", "input_dir", "output_dir", "settings")
_DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|", AUTO: AUTO}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("epibrief").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epibrief", description="Spark jobs for a daily surveillance brief."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the jobs.").set_defaults(
        command=_list_jobs
    )

    import_cmd = subparsers.add_parser(
        "import", help="Make the feeds of the brief from CSV exports."
    )
    import_cmd.add_argument(
        "--input", required=True, help="folder with the CSV exports"
    )
    import_cmd.add_argument("--output", required=True, help="new folder for the feeds")
    import_cmd.add_argument(
        "--mixed-layouts",
        action="store_true",
        help="read each lab and case file by its own header",
    )
    import_cmd.add_argument(
        "--delimiter",
        choices=_DELIMITERS,
        default="comma",
        help="auto needs --mixed-layouts",
    )
    import_cmd.add_argument(
        "--encoding",
        choices=ENCODINGS,
        default="utf-8",
        help="auto: Windows-1252 unless UTF-8",
    )
    import_cmd.add_argument(
        "--decimal-mark",
        choices=DECIMAL_MARKS,
        default=".",
        metavar="MARK",
        help="'.' or ','",
    )
    import_cmd.set_defaults(command=_import_feeds)

    superseded_cmd = subparsers.add_parser(
        "superseded", help="List the paths of an output that later versions replaced."
    )
    superseded_cmd.add_argument("path", help="folder that holds the versions")
    superseded_cmd.set_defaults(command=_list_superseded)

    compact_cmd = subparsers.add_parser(
        "compact",
        help="Merge all layers of the running totals, so that reads only scan.",
    )
    compact_cmd.add_argument(
        "--output", required=True, help="output folder of extend_running_totals"
    )
    compact_cmd.set_defaults(command=_compact_totals)

    job_subparsers = subparsers.add_parser("run", help="Run a job.").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in all_jobs().items():
        _add_job_arguments(
            job_subparsers.add_parser(
                name, help=summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("--input", required=True, help="folder with the feeds")
    parser.add_argument(
        "--output",
        help="folder for results and progress; without it, the first rows are printed",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="default: as in the settings file, or else today",
    )
    parser.add_argument(
        "--settings", type=Path, help="TOML file with names and period lengths"
    )
    for name, parameter in _get_job_parameters(job).items():
        value_type = (
            parameter.annotation
            if parameter.annotation in (int, float)
            else date.fromisoformat
        )
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=value_type,
            default=parameter.default,
            help=help_text,
        )


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if name not in _COMMON_PARAMETERS
    }


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, all_jobs()))
    for name, job in all_jobs().items():
        print(f"{name:{width}}  {summary(job)}")


def _import_feeds(args: argparse.Namespace) -> None:
    dialect = Dialect(_DELIMITERS[args.delimiter], args.encoding, args.decimal_mark)
    import_csv_feeds(
        build_session(), args.input, args.output, args.mixed_layouts, dialect
    )


def _list_superseded(args: argparse.Namespace) -> None:
    for path in StoredTable(build_session(), args.path).superseded():
        print(path)


def _compact_totals(args: argparse.Namespace) -> None:
    get_running_totals_table(build_session(), args.output).compact(fully=True)


def _resolve_settings(args: argparse.Namespace) -> Settings:
    settings = Settings(run_date=date.today())
    if args.settings:
        settings = settings.with_toml(args.settings.read_text(encoding="utf-8"))
    return replace(settings, run_date=args.run_date or settings.run_date)


def _run_job(args: argparse.Namespace) -> None:
    options = {
        **vars(args),
        "output_dir": args.output,
        "settings": _resolve_settings(args),
    }
    job_kwargs = {
        name: options[name]
        for name in inspect.signature(args.job).parameters
        if name in options
    }

    result_df = args.job(build_session(), args.input, **job_kwargs)
    if args.output is None:
        result_df.show(truncate=False)
    elif "output_dir" not in job_kwargs:
        store(result_df, f"{args.output}/{args.job.__name__}")
    elif not getattr(args.job, "returns_stored_rows", False):
        # Add a suffix to avoid colliding with tables or files that the job writes under its own name.
        store(result_df, f"{args.output}/{args.job.__name__}_result")
