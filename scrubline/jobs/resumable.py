"""An erasure job that can be interrupted at any point and resumed with the same arguments."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from scrubline.errors import ResumeMismatchError
from scrubline.jobs.erasure import (
    ErasureConfig,
    split_by_side,
    split_with_guard,
    require_new_folders,
    require_outside_input,
)
from scrubline.operators.criteria import require_valid
from scrubline.operators.matching import Matcher
from scrubline.sources import files
from scrubline.sources.publishing import is_complete, write_once
from scrubline.sources.scratch import scratch_scope
from scrubline.sources.text import (
    detect_compression,
    list_files,
    read_lines,
    write_lines,
)


def _fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent digest of the rows, including duplicates."""
    hash_sum = F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
    return ":".join(map(str, rows.agg(count("*"), hash_sum).collect()[0]))


def _write_sides_sequentially(
    sides: Mapping[str, DataFrame],
    folders: Mapping[str, str],
    compression: str,
    stop_after: str | None,
) -> list[str]:
    written_sides = []
    for side, folder in folders.items():
        write = partial(write_lines, sides[side], compression=compression)
        write_once(sides[side].sparkSession, folder, write)
        written_sides.append(side)
        if side == stop_after:
            break
    return written_sides


def resume_erasure(
    spark: SparkSession,
    config: ErasureConfig,
    progress_file: str,
    stop_after: str | None = None,
) -> list[str]:
    """Start or resume an erasure, and return the output sides written by this call.

    The first attempt to pass the guard records its arguments, criteria and input files in
    ``progress_file``; a later attempt is rejected if any of them differ. An output with a
    completion marker is never rewritten. ``stop_after`` names a side after which to pause, for
    example to review the matching lines before incurring the cost of writing the much larger
    retained output.
    """
    require_outside_input(spark, config)
    criterion_lines = read_lines(spark, config.removal_criteria)
    saved_state = files.read_json_file(spark, progress_file)
    criteria = require_valid(criterion_lines, *config.criteria_schemas)
    state = {
        "arguments": asdict(config)
        | {"criteria_schemas": sorted(config.criteria_schemas)},
        "criteria": _fingerprint(criterion_lines),
        "input files": _fingerprint(list_files(spark, config.input_directory)),
    }
    if saved_state and (
        changed := [key for key in state if state[key] != saved_state[key]]
    ):
        raise ResumeMismatchError(
            f"the erasure was started with other {' and '.join(changed)}"
        )
    outputs = config.outputs
    pending = {
        side: folder
        for side, folder in outputs.items()
        if not is_complete(spark, folder)
    }
    if saved_state and not pending:
        return []

    with scratch_scope(spark):
        lines = read_lines(spark, config.input_directory)
        matcher = Matcher(criteria)
        if saved_state:
            # Skip the guard: these criteria already passed it on the same input files.
            sides = split_by_side(matcher.flag(lines), outputs)
        else:
            _, sides = split_with_guard(
                lines, matcher, outputs, config.maximum_matching_proportion
            )
            require_new_folders(spark, outputs.values())
            files.write_note(spark, progress_file, state)
        return _write_sides_sequentially(
            sides, pending, detect_compression(lines), stop_after
        )
