"""End-to-end erasure job queries, run on warehouse tables staged as text files."""

from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2

from scrubline.errors import CriteriaError, GuardViolationError
from scrubline.jobs.erasure import (
    MATCHING,
    NON_MATCHING,
    QUARANTINE,
    ErasureConfig,
    run_erasure,
    split_lines,
)
from scrubline.jobs.launches import launch
from scrubline.jobs.resumable import resume_erasure
from scrubline.operators.criteria import CRITERIA_SCHEMA, valid_criteria
from scrubline.plans.impact import impact_by_schema
from scrubline.queries.staging import (
    StagedTextTables,
    count_lines,
    read_outputs,
    stage_text_tables,
)
from scrubline.session import run_concurrently
from scrubline.sources import files
from scrubline.sources.literals import create_literal_df
from scrubline.sources.scratch import create_session_folder
from scrubline.sources.tables import Warehouse
from scrubline.sources.text import SCRATCH_COMPRESSION, write_lines


def _new_output_paths(spark: SparkSession, *sides: str) -> dict[str, str]:
    folder = create_session_folder(spark)
    return {side: f"{folder}/{side}" for side in sides or (MATCHING, NON_MATCHING)}


def _build_job_arguments(
    criteria_path: str, archive: str, output_paths: dict[str, str], maximum: float
) -> dict[str, str | None]:
    return {
        "removal_criteria": criteria_path,
        "input_directory": archive,
        "matching_output_directory": output_paths.get(MATCHING),
        "non_matching_output_directory": output_paths[NON_MATCHING],
        "maximum_matching_proportion": str(maximum),
    }


def _count_by_digest(sides: DataFrame) -> DataFrame:
    digest = sha2("raw_line", 256).alias("line_sha256")
    return sides.groupBy(digest, "side").agg(F.count("*").alias("copies"))


def erase_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the archive using the ``extended`` criteria list and a 50% guard threshold.

    Returns ``side`` and ``raw_line`` for each line written, or no rows if the job is rejected.
    """
    output_paths = _new_output_paths(spark)
    with stage_text_tables(spark, tables_dir) as staged:
        launch(
            spark,
            **_build_job_arguments(
                staged.criteria_file("extended"), staged.archive(), output_paths, 0.5
            ),
        )
    return read_outputs(spark, output_paths)


def erase_archive_retained_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase ``routine`` matches with a 1% guard, writing and returning only the retained lines."""
    output_paths = _new_output_paths(spark, NON_MATCHING)
    with stage_text_tables(spark, tables_dir) as staged:
        launch(
            spark,
            **_build_job_arguments(
                staged.criteria_file("routine"), staged.archive(), output_paths, 0.01
            ),
        )
    return read_outputs(spark, output_paths).select("raw_line")


def erase_archive_long_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the archive using the valid backlog criteria and count lines by digest and side."""
    output_paths = _new_output_paths(spark)
    with stage_text_tables(spark, tables_dir) as staged:
        criteria_path = f"{staged.folder}/backlog"
        write_lines(
            valid_criteria(staged.warehouse.backlog), criteria_path, SCRATCH_COMPRESSION
        )
        launch(
            spark,
            **_build_job_arguments(criteria_path, staged.archive(), output_paths, 0.5),
        )
    return _count_by_digest(read_outputs(spark, output_paths))


def erase_mixed_schema_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run erasure with the combined backlog and ``draft`` criteria, allowing two schema versions.

    Returns criteria and matched line counts per schema, along with the job's written and
    unevaluated line counts. Returns no rows if the job is rejected.
    """
    schemas = (CRITERIA_SCHEMA, CRITERIA_SCHEMA.replace("/1-0-0", "/2-0-0"))
    output_paths = _new_output_paths(spark)
    schema_rows = []
    unevaluated_count = None
    with stage_text_tables(spark, tables_dir) as staged, suppress(GuardViolationError):
        sources = (staged.warehouse.backlog, staged.warehouse.criteria_list("draft"))
        raw_criteria = reduce(
            DataFrame.union, (source.select("raw_line") for source in sources)
        )
        criteria = valid_criteria(raw_criteria, *schemas)
        criteria_path = f"{staged.folder}/mixed"
        write_lines(criteria, criteria_path, SCRATCH_COMPRESSION)
        arguments = _build_job_arguments(
            criteria_path, staged.archive(), output_paths, 0.5
        )
        config = ErasureConfig.from_arguments(**arguments)
        report = run_erasure(
            spark, replace(config, criteria_schemas=schemas, count_unjudged=True)
        )
        schema_rows, unevaluated_count = [
            (schema,) for schema in schemas
        ], report.unjudged_lines
    counts = {
        f"{side}_lines": count_lines(spark, folder)
        for side, folder in output_paths.items()
    }
    counts["unjudged_lines"] = unevaluated_count
    return (
        create_literal_df(spark, schema_rows, "declared_schema string")
        .join(
            impact_by_schema(staged.warehouse.archive, criteria),
            "declared_schema",
            "left",
        )
        .fillna(0)
        .withColumns(
            {name: lit(count).cast("bigint") for name, count in counts.items()}
        )
    )


def erase_archive_guard_abort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``overbroad`` with a 10% guard and return the outcome, match stats and folder count."""
    output_paths = _new_output_paths(spark)
    with stage_text_tables(spark, tables_dir) as staged:
        arguments = _build_job_arguments(
            staged.criteria_file("overbroad"), staged.archive(), output_paths, 0.1
        )
        result = launch(spark, **arguments)
    counts = (
        result.refusal
        if isinstance(result.refusal, GuardViolationError)
        else result.report
    )
    stats = (
        (counts.total_lines, counts.matching_lines, counts.proportion)
        if counts
        else (None,) * 3
    )
    folder_count = sum(files.exists(spark, folder) for folder in output_paths.values())
    schema = (
        "outcome string, total_lines bigint, matching_lines bigint, proportion double, "
        "output_folders int"
    )
    return create_literal_df(spark, [(result.outcome, *stats, folder_count)], schema)


def erase_archive_invalid_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ``draft`` and ``bad_pattern`` lists and return the criteria reported as invalid."""
    error_dfs = [
        create_literal_df(
            spark, [], "list_name string, raw_line string, error_kind string"
        )
    ]
    with stage_text_tables(spark, tables_dir) as staged:
        for list_name in ("draft", "bad_pattern"):
            criteria_path, output_paths = staged.criteria_file(
                list_name
            ), _new_output_paths(spark)
            result = launch(
                spark,
                **_build_job_arguments(
                    criteria_path, staged.archive(), output_paths, 0.5
                ),
            )
            if isinstance(result.refusal, CriteriaError):
                error_dfs.append(
                    result.refusal.invalid_lines.select(lit(list_name), "*")
                )
        return reduce(DataFrame.union, error_dfs)


def erase_archive_no_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``routine``, then ``extended``, with the same output paths.

    Returns the outcome and output line counts after each launch.
    """
    output_paths = _new_output_paths(spark)
    rows = []
    with stage_text_tables(spark, tables_dir) as staged:
        for launch_no, list_name in enumerate(("routine", "extended"), start=1):
            arguments = _build_job_arguments(
                staged.criteria_file(list_name), staged.archive(), output_paths, 0.5
            )
            outcome = launch(spark, **arguments).outcome
            line_counts = [
                count_lines(spark, folder) for folder in output_paths.values()
            ]
            rows.append((launch_no, outcome, *line_counts))
    schema = "launch_no int, outcome string, matching_lines bigint, non_matching_lines bigint"
    return create_literal_df(spark, rows, schema)


def erase_archive_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupt an erasure of ``extended`` matches between its two writes, then resume it twice.

    Returns line counts by digest and side, which match those of an uninterrupted run.
    """
    output_paths = _new_output_paths(spark)
    with stage_text_tables(spark, tables_dir) as staged, suppress(
        CriteriaError, GuardViolationError
    ):
        arguments = _build_job_arguments(
            staged.criteria_file("extended"), staged.archive(), output_paths, 0.34
        )
        config = ErasureConfig.from_arguments(**arguments)
        for stop_after in (MATCHING, None, None):
            resume_erasure(spark, config, f"{staged.folder}/progress.json", stop_after)
    return _count_by_digest(read_outputs(spark, output_paths))


def erase_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the archive by ``extended``, quarantine malformed lines and return each line's side."""
    warehouse = Warehouse(spark, tables_dir)
    output_paths = _new_output_paths(spark, MATCHING, QUARANTINE, NON_MATCHING)
    criteria = valid_criteria(warehouse.criteria_list("extended"))
    with suppress(GuardViolationError):
        split_lines(
            warehouse.archive,
            criteria,
            output_paths,
            0.5,
            compression=SCRATCH_COMPRESSION,
        )
    return read_outputs(spark, output_paths)


def _resolve_arguments(config: Row, text: StagedTextTables) -> dict[str, str | None]:
    """Resolve names in a stored config to paths, confining outputs to the launch's own folder."""

    def resolve_input_path(name: str) -> str:
        return {"archive": text.archive, "incoming": text.incoming}.get(
            name, text.empty_archive
        )()

    def resolve_output_path(name: str) -> str:
        return f"{text.folder}/launch-{config.config_id}/{sha256(name.encode()).hexdigest()}"

    resolvers = {
        "removal_criteria": text.criteria_file,
        "input_directory": resolve_input_path,
        "matching_output_directory": resolve_output_path,
        "non_matching_output_directory": resolve_output_path,
        "maximum_matching_proportion": str,
    }
    return {
        name: config[name] and resolve(config[name])
        for name, resolve in resolvers.items()
    }


def erase_configured_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job for each ``job_configs`` row and return its outcome and output line counts."""

    def run_job(config_id: int, arguments: dict[str, str | None]) -> tuple:
        outcome = launch(spark, **arguments).outcome
        folders = (
            arguments[f"{side}_output_directory"] for side in (MATCHING, NON_MATCHING)
        )
        return config_id, outcome, *(count_lines(spark, folder) for folder in folders)

    with stage_text_tables(spark, tables_dir) as staged:
        # Safe to collect: this is a small, manually maintained table with one Spark job per row.
        configs = staged.warehouse.table("job_configs").collect()
        jobs = (
            partial(run_job, config.config_id, _resolve_arguments(config, staged))
            for config in configs
        )
        rows = run_concurrently(spark, jobs)
    counts_ddl = "matching_written bigint, non_matching_written bigint"
    return create_literal_df(
        spark, rows, f"config_id bigint, outcome string, {counts_ddl}"
    )
