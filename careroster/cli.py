"""Command-line interface: `python -m careroster list` and `python -m careroster run JOB`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from careroster.catalog import Job, jobs, summary
from careroster.plans.screening.facilities import screen_facility
from careroster.plans.screening.inputs import MissingInputError
from careroster.profiles import PROFILES, RunSettings, load_profiles
from careroster.session import build_session
from careroster.sources.extracts import SNAPSHOT_FORMATS, write_snapshot
from careroster.sources.storage import StoredTable
from careroster.streaming.runner import StreamOptions

Parameters = Mapping[str, inspect.Parameter]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    catalog = {"screen_facility": screen_facility, **jobs()}
    if args.command == "list":
        for name in sorted(catalog):
            print(f"{name:30}{summary(catalog[name])}")
        return 0

    if args.job not in catalog:
        parser.error(f"there is no job {args.job}; `list` shows all jobs")
    job = catalog[args.job]
    try:
        options = _build_job_options(job, args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    return _run_job(job, options, args)


def _run_job(job: Job, options: dict, args: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careroster").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = job(spark, args.input, **options)
    except MissingInputError as error:
        print(error, file=sys.stderr)
        return 1
    results_table = StoredTable(spark, f"{args.output}/results/{args.job}")
    output_path = results_table.next_part(str(args.run_date)).path
    write_snapshot(result_df, output_path, args.format)
    print(output_path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="careroster", description="Screen patient rosters."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs")
    run = commands.add_parser(
        "run", help="run a job, write its result and print where it is"
    )
    add = run.add_argument
    add("job", help="the job's name, such as screen_all_facilities")
    add("--input", required=True, help="the folder with the input tables")
    add("--output", required=True, help="the folder for stored tables and results")
    add("--format", choices=SNAPSHOT_FORMATS, default="parquet", help="of the result")
    add(
        "--profiles",
        help="a JSON file of facility profiles to use instead of the built-in ones",
    )
    add("--facility", action="append", help="only this facility; may be repeated")
    add(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    add(
        "--email-prefix",
        default=RunSettings.email_prefix,
        help="of placeholder addresses",
    )
    add(
        "--email-domain",
        default=RunSettings.email_domain,
        help="of placeholder addresses",
    )
    add(
        "--poll-every",
        metavar="INTERVAL",
        help="keep a stream running, as with '1 minute'",
    )
    add(
        "--set",
        action="append",
        metavar="NAME=VALUE",
        help="one of the job's own parameters",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    return parser


def _build_job_options(job: Job, args: argparse.Namespace) -> dict:
    """Convert CLI options to the job's keyword arguments. Raise on an unsupported option."""
    job_params = inspect.signature(job).parameters
    settings = RunSettings(args.run_date, args.email_prefix, args.email_domain)
    common_options = {"output_dir": args.output, "settings": settings}
    options = {
        name: value for name, value in common_options.items() if name in job_params
    }
    if args.poll_every:
        if "pace" not in job_params:
            raise ValueError("it is not a stream")
        options["pace"] = StreamOptions(poll_every=args.poll_every)
    if args.profiles or args.facility or job is screen_facility:
        options |= _build_facility_options(job_params, args)
    return options | dict(
        _parse_job_option(job_params, option) for option in args.set or ()
    )


def _build_facility_options(job_params: Parameters, args: argparse.Namespace) -> dict:
    profiles = load_profiles(args.profiles) if args.profiles else PROFILES
    profiles_by_name = {profile.name: profile for profile in profiles}
    names = list(dict.fromkeys(args.facility or profiles_by_name))
    if unknown := [name for name in names if name not in profiles_by_name]:
        raise ValueError(f"there is no profile for {', '.join(unknown)}")
    if "profiles" in job_params:
        return {"profiles": [profiles_by_name[name] for name in names]}
    if "profile" not in job_params:
        raise ValueError("it does not take facilities")
    if len(names) != 1:
        raise ValueError("it works on one facility; name it with --facility")
    return {"profile": profiles_by_name[names[0]]}


def _parse_job_option(job_params: Parameters, assignment: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of the parameter's default."""
    name, _, text = assignment.partition("=")
    by_type = {
        bool: _parse_boolean,
        int: int,
        float: float,
        str: str,
        date: date.fromisoformat,
    }
    parsers = {
        key: by_type.get(type(param.default)) for key, param in job_params.items()
    }
    if not parsers.get(name):
        settable = (
            ", ".join(key for key, parser in parsers.items() if parser) or "nothing"
        )
        raise ValueError(f"{name} cannot be set; {settable} can")
    return name, parsers[name](text)


def _parse_boolean(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text == "true"
