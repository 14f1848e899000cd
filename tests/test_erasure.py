"""Test the text file erasure job and its CLI. All lines are synthetic."""

import gzip
import json
import os
import subprocess
import sys
from collections import Counter
from dataclasses import asdict, replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from scrubline import cli, errors
from scrubline.jobs import resumable
from scrubline.jobs.erasure import (
    MATCHING,
    NON_MATCHING,
    ErasureConfig,
    ErasureReport,
    run_erasure,
)
from scrubline.jobs.resumable import resume_erasure
from scrubline.operators import guard
from scrubline.queries.catalog import QUERIES
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    SimulatedCrash,
    crash_after,
    crash_within_folder_rename,
    entity,
    event_line,
    json_criterion,
    read_parquet_values,
    pojo_criterion,
    read_text,
    read_visible_files,
    wrap_in_envelope,
    write_text,
)

CRITERIA = [
    pojo_criterion("user_ipaddress", "192.0.2.7"),
    json_criterion(
        "unstruct_event",
        f"{ACCOUNT_SCHEMA_PREFIX}/1-0-*",
        "$.email",
        "ada@mail.example",
    ),
]
ERASED = [
    *[event_line(event_id="shared", user_ipaddress="192.0.2.7")] * 2,
    event_line(
        unstruct_event=wrap_in_envelope(
            entity(f"{ACCOUNT_SCHEMA_PREFIX}/1-0-2", email="ada@mail.example")
        )
    ),
]
MALFORMED = ["", ERASED[0][:-1]]
RETAINED = [
    *[event_line(event_id="shared")] * 6,
    event_line(page_title=' "quoted", \\ é 😀 '),
]


@pytest.fixture
def config(tmp_path):
    """Configure a job over 12 lines (3 matching) in plain, CRLF and gzip files, plus a marker."""
    first_run = tmp_path / "archive/run=1"
    second_run = tmp_path / "archive/run=2"
    write_text(first_run / "part-0.csv", [*ERASED[:2], *MALFORMED])
    write_text(
        first_run / "part-1", [f"{line}\r" for line in (ERASED[2], *RETAINED[:3])]
    )
    write_text(second_run / "_LOADED", ["not an event"])
    (second_run / "part-0.gz").write_bytes(
        gzip.compress("\n".join(RETAINED[3:]).encode())
    )
    return ErasureConfig(
        removal_criteria=write_text(tmp_path / "criteria.json", CRITERIA),
        input_directory=f"{tmp_path}/archive",
        matching_output_directory=f"{tmp_path}/out/erased",
        non_matching_output_directory=f"{tmp_path}/out/kept",
        maximum_matching_proportion=0.5,
    )


def assert_split(config):
    assert read_text(config.matching_output_directory) == Counter(ERASED)
    assert read_text(config.non_matching_output_directory) == Counter(
        RETAINED + MALFORMED
    )


def test_splits_archive_into_flat_directories_preserving_lines(
    spark, config, tmp_path, any_strategy
):
    assert run_erasure(spark, config) == ErasureReport(total_lines=12, matching_lines=3)
    assert_split(config)
    assert {len(path.parts) for path in read_visible_files(tmp_path / "out")} == {2}


def test_erases_matching_email_campaign_events(spark, config, tmp_path):
    """Five events share a recipient, but only one has the criterion's schema; event IDs repeat."""

    def email_event(name, recipient, **fields):
        body = entity(
            f"iglu:example.mailer/{name}/jsonschema/1-0-0", recipient=recipient
        )
        return event_line(unstruct_event=wrap_in_envelope(body), **fields)

    page_schema = "iglu:example.tracker/page/jsonschema/1-0-0"
    opt_out_schema = "iglu:example.mailer/opt_out/jsonschema/1-0-*"
    lines = [
        email_event("sent", "bob"),
        email_event("refused", "ada"),
        email_event("returned", "ada"),
        email_event("followed", "ada", user_ipaddress="192.0.2.7"),
        email_event("reported", "ada"),
        email_event("opt_out", "ada"),
        email_event(
            "read",
            "bob",
            event_id="again",
            contexts=wrap_in_envelope([entity(page_schema, id="page-1")]),
        ),
        email_event("read", "bob", event_id="again"),
        event_line(event_id="again"),
    ]
    criteria = [
        pojo_criterion("user_ipaddress", "192.0.2.7"),
        json_criterion("unstruct_event", opt_out_schema, "$.recipient", "ada"),
        json_criterion("contexts", page_schema, "$.id", "page-1"),
    ]
    config = replace(
        config,
        removal_criteria=write_text(tmp_path / "criteria.json", criteria),
        input_directory=write_text(tmp_path / "campaign.tsv", lines),
        maximum_matching_proportion=0.34,
    )
    assert run_erasure(spark, config) == ErasureReport(total_lines=9, matching_lines=3)
    erased = Counter(lines[index] for index in (3, 5, 6))
    assert read_text(config.matching_output_directory) == erased
    assert read_text(config.non_matching_output_directory) == Counter(lines) - erased


def test_discards_matches_without_matching_output_directory(spark, config, tmp_path):
    run_erasure(spark, replace(config, matching_output_directory=None))
    assert read_text(tmp_path / "out") == Counter(RETAINED + MALFORMED)


def test_quarantined_lines_are_written_separately_and_count_against_guard(
    spark, config, tmp_path
):
    config = replace(config, quarantine_directory=f"{tmp_path}/out/unjudged")
    with pytest.raises(errors.GuardViolationError):
        run_erasure(spark, replace(config, maximum_matching_proportion=0.4))
    assert run_erasure(spark, config).quarantined_lines == 2
    assert read_text(config.quarantine_directory) == Counter(MALFORMED)
    assert read_text(config.non_matching_output_directory) == Counter(RETAINED)


def test_guard_rejects_proportion_equal_to_maximum(spark, config, tmp_path):
    with pytest.raises(
        errors.GuardViolationError, match="proportion of 0.25.*maximum of 0.25"
    ):
        run_erasure(spark, replace(config, maximum_matching_proportion=0.25))
    assert not (tmp_path / "out").exists()


def test_raw_lines_are_not_persisted_before_guard_passes(
    spark, config, scratch, any_strategy
):
    def failing_guard(*counts):
        assert "\\t" not in read_parquet_values(scratch)
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
        raise errors.GuardViolationError(*counts)

    with patch.object(guard, "check_guard", failing_guard), pytest.raises(
        errors.GuardViolationError
    ):
        run_erasure(spark, config)
    assert not any(scratch.iterdir())


def test_zero_maximum_allows_only_empty_input(spark, config, tmp_path):
    empty_criteria_path = write_text(tmp_path / "none.json", [])
    config = replace(
        config, removal_criteria=empty_criteria_path, maximum_matching_proportion=0
    )
    with pytest.raises(errors.GuardViolationError):
        run_erasure(spark, config)
    (tmp_path / "vacant").mkdir()
    report = run_erasure(spark, replace(config, input_directory=f"{tmp_path}/vacant"))
    assert (report.total_lines, report.proportion) == (0, None)


def test_validates_criteria_before_reading_archive(spark, config, tmp_path):
    write_text(tmp_path / "criteria.json", [*CRITERIA, ""])
    with pytest.raises(errors.InvalidCriteriaError):
        run_erasure(
            spark, replace(config, input_directory=f"{tmp_path}/no such folder")
        )
    assert not (tmp_path / "out").exists()


def test_writes_nothing_if_second_output_exists(spark, config, tmp_path):
    write_text(tmp_path / "out/kept/earlier", ["an earlier result"])
    with pytest.raises(errors.OutputExistsError):
        run_erasure(spark, config)
    assert read_text(tmp_path / "out") == {"an earlier result": 1}


@pytest.mark.parametrize("folder", ["out/kept/", "out/kept/erased"])
def test_rejects_overlapping_output_directories(spark, config, tmp_path, folder):
    with pytest.raises(errors.OutputExistsError):
        run_erasure(
            spark,
            replace(config, matching_output_directory=f"file:{tmp_path}/{folder}"),
        )
    assert not (tmp_path / "out").exists()


def test_rejects_output_inside_input_directory(spark, config, tmp_path):
    config = replace(config, matching_output_directory=f"file:{tmp_path}/archive/run=9")
    for job in (
        run_erasure,
        partial(resume_erasure, progress_file=f"{tmp_path}/progress.json"),
    ):
        with pytest.raises(errors.BadArgumentsError, match="inside the input"):
            job(spark, config)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("maximum", [None, "", "1%", "NaN", "1e999", " 0.5"])
def test_rejects_invalid_maximum_argument(config, maximum):
    with pytest.raises(errors.BadArgumentsError):
        ErasureConfig.from_arguments(
            **asdict(config) | {"maximum_matching_proportion": maximum}
        )


def test_resume_writes_each_output_once(spark, config, tmp_path):
    progress_file = f"{tmp_path}/progress.json"
    assert resume_erasure(spark, config, progress_file, stop_after=MATCHING) == [
        MATCHING
    ]
    committed_files = read_visible_files(tmp_path / "out")

    with crash_after(resumable, "write_lines"), pytest.raises(SimulatedCrash):
        resume_erasure(spark, config, progress_file)
    assert read_visible_files(tmp_path / "out") == committed_files

    assert resume_erasure(spark, config, progress_file) == [NON_MATCHING]
    assert resume_erasure(spark, config, progress_file) == []
    assert committed_files.items() <= read_visible_files(tmp_path / "out").items()
    assert_split(config)


def test_resume_treats_partially_copied_output_as_incomplete(spark, config, tmp_path):
    progress_file = f"{tmp_path}/progress.json"
    resume_erasure(spark, config, progress_file, stop_after=MATCHING)
    with crash_within_folder_rename(), pytest.raises(SimulatedCrash):
        resume_erasure(spark, config, progress_file)
    assert (
        0
        < read_text(config.non_matching_output_directory).total()
        < len(RETAINED + MALFORMED)
    )
    assert resume_erasure(spark, config, progress_file) == [NON_MATCHING]
    assert_split(config)


@pytest.mark.parametrize("changed", ["criteria.json", "archive/run=3/part-0"])
def test_resume_rejects_changed_criteria_or_input(spark, config, tmp_path, changed):
    resume_erasure(spark, config, f"{tmp_path}/progress.json", stop_after=MATCHING)
    write_text(tmp_path / changed, CRITERIA[:1])
    with pytest.raises(errors.ResumeMismatchError):
        resume_erasure(spark, config, f"{tmp_path}/progress.json")


@pytest.fixture
def command(spark, config, capsys):
    """Provide a CLI runner that builds arguments from ``config`` and returns (status, outcome)."""

    def run(name, *, without=(), **overrides):
        arguments = asdict(replace(config, criteria_schemas=(), **overrides))
        option_keys = [
            key for key in arguments if arguments[key] and not key.endswith(without)
        ]
        status = cli.main(
            [
                name,
                *(f"--{key.replace('_', '-')}={arguments[key]}" for key in option_keys),
            ]
        )
        return status, json.loads(capsys.readouterr().out)

    return run


def test_cli_rehearse_erase_and_reconcile(command, config, tmp_path):
    success_report = {
        "outcome": "done",
        "total_lines": 12,
        "matching_lines": 3,
        "quarantined_lines": 0,
    }
    assert command("rehearse", without="output_directory") == (
        0,
        success_report | {"unjudged_lines": 2},
    )
    assert not (tmp_path / "out").exists()
    assert command("erase", maximum_matching_proportion=0.1) == (
        1,
        {"outcome": "guard_violated"},
    )
    assert command("erase") == (0, success_report | {"unjudged_lines": None})
    assert_split(config)

    assert command("reconcile", without="proportion")[0] == 0
    write_text(tmp_path / "out/kept/stray", ERASED[:1])
    mismatch_report = {"outcome": "outputs_differ", "differing_texts": 1}
    assert command("reconcile", without="proportion") == (1, mismatch_report)


@pytest.mark.parametrize(
    ("line", "status", "fault"),
    [
        (pojo_criterion("userId", "ada"), 0, "unknown_field"),
        ("ada", 1, "not_json_object"),
    ],
)
def test_cli_rehearse_reports_unmatchable_and_invalid_criteria(
    spark, config, tmp_path, capsys, line, status, fault
):
    criteria_path = write_text(tmp_path / "criteria.json", [*CRITERIA, line])
    path_args = [
        "--removal-criteria",
        criteria_path,
        "--input-directory",
        config.input_directory,
    ]
    assert (
        cli.main(["rehearse", *path_args, "--maximum-matching-proportion", "1"])
        == status
    )
    assert capsys.readouterr().err == f"{fault}: {line}\n"


def test_cli_rejects_non_utf8_jvm_encoding(config):
    path_args = [
        "--removal-criteria",
        config.removal_criteria,
        "--input-directory",
        "unread",
    ]
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "scrubline",
            "rehearse",
            *path_args,
            "--maximum-matching-proportion=1",
        ],
        env=os.environ
        | {"JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII -Dspark.ui.enabled=false"},
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 1 and b"do not default to UTF-8" in result.stderr


def test_cli_erase_in_place(command, config):
    assert command("erase-in-place", without="output_directory")[1]["rewritten"] == [
        "1"
    ]
    assert read_text(f"{config.input_directory}/run=1") == Counter(
        MALFORMED + RETAINED[:3]
    )


def test_cli_query_lists_and_runs_queries(spark, odd_warehouse, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.split())
    path_args = ["--tables", odd_warehouse, "--output-directory", f"{tmp_path}/profile"]
    assert cli.main(["query", "field_profile", *path_args]) == 0
    assert json.loads(capsys.readouterr().out) == {"outcome": "done", "rows": 117}


def test_cli_republish(spark, config, tmp_path):
    path_args = [
        "--input-directory",
        config.input_directory,
        "--output-directory",
        f"{tmp_path}/runs",
    ]
    assert cli.main(["republish", *path_args]) == 0
    assert read_text(tmp_path / "runs/run=unknown") == Counter(
        ERASED + RETAINED + MALFORMED
    )
