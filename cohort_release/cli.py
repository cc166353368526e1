"""Draw professionals from an event log and release their events under pseudonyms."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohort_release.errors import ReleaseError
from cohort_release.jobs.catalog import JOBS
from cohort_release.plans.from_files import (
    INPUT_FORMATS,
    extract_from_files,
    read_exclusions,
)
from cohort_release.plans.wave import FILE_FORMATS
from cohort_release.session import session_builder
from cohort_release.sources.files import write_table
from cohort_release.sources.settings import read_settings

# Maps each option of the "run" command to the job parameters it can set.
_JOB_OPTIONS = {
    "output": ["output_dir"],
    "settings": ["settings", "period"],
    "seed": ["seed"],
    "secret_file": ["secret"],
    "exports": ["exports_dir"],
    "strict": ["strict"],
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (ReleaseError, FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohort-release", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    extract = subparsers.add_parser(
        "extract", help="run one wave; run it again to finish one that stopped"
    )
    extract.set_defaults(command=_run_extract)
    extract.add_argument(
        "input", help="a CSV log, a folder of CSV exports, or a Parquet table"
    )
    extract.add_argument(
        "--settings",
        required=True,
        help="JSON with number_of_samples, start_period, end_period",
    )
    extract.add_argument(
        "--output",
        default=f"releases/{date.today()}",
        help="the wave's folder (%(default)s)",
    )
    extract.add_argument(
        "--registry", help="the registry of the previous wave, as JSON or Parquet"
    )
    extract.add_argument(
        "--cumulative",
        action="store_true",
        help="also release the registry's professionals",
    )
    extract.add_argument(
        "--exclusions",
        help="a CSV or Parquet table of professional_id never to draw or release",
    )
    extract.add_argument("--seed", type=int, help="makes the draw repeatable")
    extract.add_argument(
        "--secret-file",
        type=Path,
        help="derive tokens from this file's text instead of at random",
    )
    extract.add_argument(
        "--input-format",
        choices=INPUT_FORMATS,
        help="guessed from the path if left out",
    )
    extract.add_argument("--output-format", choices=FILE_FORMATS, default="csv")

    run = subparsers.add_parser(
        "run", help="run one job on a folder of the platform's tables"
    )
    run.set_defaults(command=_run_job)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the command 'jobs'"
    )
    run.add_argument("data_dir", help="the folder with the Parquet tables")
    run.add_argument(
        "--output", help="the folder for what the job saves, if it saves anything"
    )
    run.add_argument(
        "--settings",
        help="a wave's JSON settings, to replace the job's default budget or period",
    )
    run.add_argument("--seed", type=int, help="the seed of the job's draw")
    run.add_argument(
        "--secret-file",
        type=Path,
        help="the file with the secret, for jobs that derive tokens from one",
    )
    run.add_argument(
        "--exports", help="a folder of CSV exports to examine instead of their table"
    )
    run.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail on the first fault in the input",
    )
    run.add_argument(
        "--result",
        help="save the job's result as a Parquet table instead of showing its first rows",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _read_secret(arguments: argparse.Namespace) -> str | None:
    return arguments.secret_file.read_text().strip() if arguments.secret_file else None


def _run_extract(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    release = extract_from_files(
        spark,
        arguments.input,
        arguments.settings,
        arguments.output,
        registry_file=arguments.registry,
        cumulative=arguments.cumulative,
        input_format=arguments.input_format,
        exclusions=(
            read_exclusions(spark, arguments.exclusions)
            if arguments.exclusions
            else None
        ),
        seed=arguments.seed,
        secret=_read_secret(arguments),
        file_format=arguments.output_format,
    )
    _print_comparison(release.comparison)
    print(
        f"\nShare only {release.shared.path}; {release.private.path} holds original ids."
    )


def _print_comparison(comparison: dict) -> None:
    rows = {
        "mean": [
            comparison[name] for name in ("original_mean", "sampled_mean", "difference")
        ]
    }
    for decile in comparison["deciles"]:
        rows[f"percentile {decile['percentile']}"] = [
            decile[name] for name in ("full_data", "sampled", "difference")
        ]
    print(f"{'history length':<16}{'input':>12}{'extract':>12}{'difference':>12}")
    for label, values in rows.items():
        print(
            f"{label:<16}"
            + "".join(
                f"{'-':>12}" if value is None else f"{value:>12.2f}" for value in values
            )
        )


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    parameters = inspect.signature(job).parameters
    for option, param_names in _JOB_OPTIONS.items():
        if getattr(arguments, option) is not None and not any(
            name in parameters for name in param_names
        ):
            raise ValueError(
                f"{arguments.job} has no use for --{option.replace('_', '-')}"
            )
    if "secret" in parameters and arguments.secret_file is None:
        raise ValueError(f"{arguments.job} needs --secret-file")
    spark = _get_spark_session()
    cli_values = {"output_dir": arguments.output, "exports_dir": arguments.exports}
    cli_values |= {
        "seed": arguments.seed,
        "secret": _read_secret(arguments),
        "strict": arguments.strict,
    }
    if arguments.settings:
        settings = read_settings(spark, arguments.settings)
        cli_values |= {"settings": settings, "period": settings.period}
    job_kwargs = {
        name: value
        for name, value in cli_values.items()
        if name in parameters and value is not None
    }
    result: DataFrame = job(spark, arguments.data_dir, **job_kwargs)
    if arguments.result:
        write_table(result, arguments.result)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<34}{inspect.getdoc(job).splitlines()[0]}")
