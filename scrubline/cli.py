"""Command-line interface. Each command prints its outcome as one line of JSON.

The exit status is 0 for the outcome ``done``, 1 for any other, and 2 for invalid arguments.
"""

import json
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from scrubline.errors import CriteriaError, ErasureError
from scrubline.jobs.erasure import ErasureConfig, run_erasure, split_lines
from scrubline.jobs.in_place import erase_runs
from scrubline.jobs.republish import republish
from scrubline.jobs.resumable import resume_erasure
from scrubline.operators.criteria import CRITERIA_SCHEMA, require_valid
from scrubline.operators.guard import parse_maximum
from scrubline.plans.criteria_checks import find_unmatchable_criteria
from scrubline.plans.reconciliation import reconcile
from scrubline.queries.catalog import QUERIES, summary
from scrubline.sources.scratch import materialize
from scrubline.sources.text import read_lines


def _criteria(spark: SparkSession, options: Namespace) -> DataFrame:
    return require_valid(
        read_lines(spark, options.removal_criteria), *options.criteria_schemas
    )


def _print_criteria_issues(issues_df: DataFrame, reason_column: str) -> None:
    for row in issues_df.select(reason_column, "raw_line").toLocalIterator():
        print(*row, sep=": ", file=sys.stderr)


def _run_erase(spark: SparkSession, options: Namespace) -> dict:
    """Split an archive into the lines that match a criteria file and those that do not."""
    config = ErasureConfig(
        **{f.name: getattr(options, f.name) for f in fields(ErasureConfig)}
    )
    if options.progress_file:
        return {"written": resume_erasure(spark, config, options.progress_file)}
    return asdict(run_erasure(spark, config))


def _run_dry_run(spark: SparkSession, options: Namespace) -> dict:
    """Check criteria and guard without writing; count unjudged lines and name dead criteria."""
    criteria = _criteria(spark, options)
    _print_criteria_issues(find_unmatchable_criteria(criteria), "reason")
    lines = read_lines(spark, options.input_directory)
    maximum = options.maximum_matching_proportion
    return asdict(split_lines(lines, criteria, {}, maximum, count_unjudged=True))


def _run_erase_in_place(spark: SparkSession, options: Namespace) -> dict:
    """Rewrite, without the matching lines, those run=<id> folders of an archive that have any."""
    criteria = _criteria(spark, options)
    maximum = options.maximum_matching_proportion
    return asdict(erase_runs(spark, options.input_directory, criteria, maximum))


def _run_reconcile(spark: SparkSession, options: Namespace) -> dict:
    """Check that a finished erasure lost, doubled, altered and misplaced no line."""
    criteria = _criteria(spark, options)
    diff_count = reconcile(
        read_lines(spark, options.input_directory),
        criteria,
        read_lines(spark, options.matching_output_directory),
        read_lines(spark, options.non_matching_output_directory),
    ).count()
    return {
        "outcome": "outputs_differ" if diff_count else "done",
        "differing_texts": diff_count,
    }


def _run_republish(spark: SparkSession, options: Namespace) -> dict:
    """Sort an erasure's flat output into run=<id> folders; repeat it to continue after a stop."""
    return {
        "complete": republish(spark, options.input_directory, options.output_directory)
    }


def _run_query(spark: SparkSession, options: Namespace) -> dict:
    """Run a ready-made query over a folder of warehouse tables and store its result."""
    result_df = QUERIES[options.name](spark, options.tables)
    return {"rows": materialize(result_df, options.output_directory).count()}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="scrubline", description="Erase people from event archives."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, run: Callable, **kwargs: object) -> Callable:
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **kwargs
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    def add_archive_command(name: str, run: Callable, guarded: bool = True) -> Callable:
        add = add_command(name, run)
        add(
            "--removal-criteria",
            required=True,
            help="file or folder with one criterion per line",
        )
        schema_help = f"a schema that criteria may declare; repeatable (default: {CRITERIA_SCHEMA})"
        add(
            "--criteria-schema",
            action="append",
            default=[],
            dest="criteria_schemas",
            help=schema_help,
        )
        add("--input-directory", required=True, help="folder with the event lines")
        if guarded:
            limit_help = "refuse to erase this share of the lines, or more"
            add(
                "--maximum-matching-proportion",
                required=True,
                type=parse_maximum,
                help=limit_help,
            )
        return add

    add = add_archive_command("erase", _run_erase)
    add(
        "--non-matching-output-directory",
        required=True,
        help="new folder for the retained lines",
    )
    add(
        "--matching-output-directory",
        help="new folder for the erased lines; else none is kept",
    )
    add(
        "--quarantine-directory",
        help="new folder for malformed lines; else they are retained",
    )
    add(
        "--count-unjudged",
        action="store_true",
        help="count malformed lines; parses every line",
    )
    add(
        "--progress-file",
        help="make the job resumable, and record its progress in this file",
    )

    add_archive_command("rehearse", _run_dry_run)
    add_archive_command("erase-in-place", _run_erase_in_place)

    add = add_archive_command("reconcile", _run_reconcile, guarded=False)
    add(
        "--non-matching-output-directory",
        required=True,
        help="folder with the retained lines",
    )
    add(
        "--matching-output-directory",
        required=True,
        help="folder with the erased lines",
    )

    add = add_command("republish", _run_republish)
    add("--input-directory", required=True, help="folder with the retained lines")
    add("--output-directory", required=True, help="new folder for the archive")

    epilog = "\n".join(
        f"{name}\n    {summary(query)}" for name, query in QUERIES.items()
    )
    add = add_command(
        "query", _run_query, epilog=epilog, formatter_class=RawDescriptionHelpFormatter
    )
    add("name", choices=QUERIES, metavar="NAME", help="one of the queries below")
    add("--tables", required=True, help="folder with one <name>.parquet per table")
    add(
        "--output-directory",
        required=True,
        help="new folder for the result, as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("scrubline").getOrCreate()
    try:
        result = {"outcome": "done", **options.run(spark, options)}
    except ErasureError as error:
        if isinstance(error, CriteriaError):
            _print_criteria_issues(error.invalid_lines, "error_kind")
        else:
            print(error, file=sys.stderr)
        result = {"outcome": error.outcome}
    print(json.dumps(result))
    return int(result["outcome"] != "done")
