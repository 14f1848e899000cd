"""The erasure job: split event lines by a criteria list, subject to the proportion guard.

The first pass matches and counts the lines, storing only hashes of the matching ones. No raw text
is persisted until the guard passes; each output is then written in one inexpensive pass.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from scrubline.errors import BadArgumentsError, OutputExistsError
from scrubline.functions.fields import is_well_formed
from scrubline.operators import guard
from scrubline.operators.criteria import CRITERIA_SCHEMA, require_valid
from scrubline.operators.matching import Matcher
from scrubline.sources import files
from scrubline.sources.scratch import scratch_scope
from scrubline.sources.text import (
    NO_COMPRESSION,
    detect_compression,
    read_lines,
    write_lines,
)

MATCHING = "matching"
QUARANTINE = "quarantine"
NON_MATCHING = "non_matching"

_REQUIRED_ARGUMENTS = (
    "removal_criteria",
    "input_directory",
    "non_matching_output_directory",
    "maximum_matching_proportion",
)


@dataclass(frozen=True, kw_only=True)
class ErasureConfig:
    """Configuration for an erasure job.

    If ``matching_output_directory`` is unset, matching lines are dropped. If
    ``quarantine_directory`` is set, malformed lines are written there instead of being retained,
    and count towards the guard limit like matching lines. Each criterion line may declare any of
    the ``criteria_schemas``. ``count_unjudged`` enables counting malformed lines, which requires
    parsing every line.
    """

    removal_criteria: str
    input_directory: str
    non_matching_output_directory: str
    maximum_matching_proportion: float
    matching_output_directory: str | None = None
    quarantine_directory: str | None = None
    criteria_schemas: Sequence[str] = (CRITERIA_SCHEMA,)
    count_unjudged: bool = False

    @classmethod
    def from_arguments(cls, **raw_args: str | None) -> Self:
        """Build a configuration from raw string arguments, treating empty values as missing."""
        args = {name: value for name, value in raw_args.items() if value}
        if missing := [name for name in _REQUIRED_ARGUMENTS if name not in args]:
            raise BadArgumentsError(f"missing argument(s): {', '.join(missing)}")
        max_proportion = guard.parse_maximum(args.pop("maximum_matching_proportion"))
        return cls(maximum_matching_proportion=max_proportion, **args)

    @property
    def outputs(self) -> dict[str, str]:
        """The configured output folders, keyed by output name, in write order."""
        folders = {
            MATCHING: self.matching_output_directory,
            QUARANTINE: self.quarantine_directory,
            NON_MATCHING: self.non_matching_output_directory,
        }
        return {name: folder for name, folder in folders.items() if folder}


@dataclass(frozen=True)
class ErasureReport:
    """Counts of the lines read and removed by an erasure.

    ``unjudged_lines`` is the number of malformed lines, or None if they were not counted.
    """

    total_lines: int
    matching_lines: int
    quarantined_lines: int = 0
    unjudged_lines: int | None = None

    @property
    def removed_lines(self) -> int:
        """The number of matching and quarantined lines."""
        return self.matching_lines + self.quarantined_lines

    @property
    def proportion(self) -> float | None:
        """The proportion of lines removed, as checked by the guard; None for empty input."""
        return guard.proportion(self.removed_lines, self.total_lines)


def split_by_side(flagged: DataFrame, outputs: Collection[str]) -> dict[str, DataFrame]:
    """Split lines by output. Malformed lines are retained unless there is a quarantine output."""
    quarantined = (
        ~expr(is_well_formed("raw_line")) if QUARANTINE in outputs else lit(False)
    )
    matched = col("matched")
    conditions = {
        MATCHING: matched,
        QUARANTINE: quarantined,
        NON_MATCHING: ~matched & ~quarantined,
    }
    return {name: flagged.filter(conditions[name]) for name in outputs}


def split_with_guard(
    lines: DataFrame,
    matcher: Matcher,
    outputs: Collection[str],
    max_proportion: float,
    count_unjudged: bool = False,
) -> tuple[ErasureReport, dict[str, DataFrame]]:
    """Check the guard, then return the report and a DataFrame for each requested output."""
    result = matcher.census(
        lines.select("raw_line"), count_unjudged or QUARANTINE in outputs
    )
    malformed = result.malformed_lines
    quarantined = malformed if QUARANTINE in outputs else 0
    report = ErasureReport(
        result.total_lines, result.matching_lines, quarantined, malformed
    )
    guard.check_guard(report.removed_lines, report.total_lines, max_proportion)
    return report, split_by_side(result.flagged, outputs)


def require_outside_input(spark: SparkSession, config: ErasureConfig) -> None:
    """Refuse outputs inside the input folder, whose next scan would take them for the archive."""
    for folder in config.outputs.values():
        if files.is_inside(spark, folder, config.input_directory):
            raise BadArgumentsError(f"the output {folder} lies inside the input folder")


def require_new_folders(spark: SparkSession, folders: Collection[str]) -> None:
    """Reject outputs that exist or overlap, so that no write fails after another has finished."""
    paths = sorted(f"{files.qualify_path(spark, folder)}/" for folder in folders)
    if any(child.startswith(parent) for parent, child in pairwise(paths)):
        raise OutputExistsError(
            f"the output folders must lie apart: {', '.join(folders)}"
        )
    if existing := [folder for folder in folders if files.exists(spark, folder)]:
        raise OutputExistsError(f"output exists already: {', '.join(existing)}")


def split_lines(
    lines: DataFrame,
    criteria: DataFrame,
    outputs: Mapping[str, str],
    max_proportion: float,
    count_unjudged: bool = False,
    compression: str = NO_COMPRESSION,
) -> ErasureReport:
    """Write each output's lines, unchanged, to its folder in ``outputs`` as unpartitioned text.

    Nothing is written unless the guard passes and all folders are new.
    """
    with scratch_scope(lines.sparkSession):
        report, splits = split_with_guard(
            lines, Matcher(criteria), outputs, max_proportion, count_unjudged
        )
        require_new_folders(lines.sparkSession, outputs.values())
        for name, folder in outputs.items():
            write_lines(splits[name], folder, compression)
    return report


def run_erasure(spark: SparkSession, config: ErasureConfig) -> ErasureReport:
    """Run an erasure on a text archive, validating the criteria file before reading any events.

    Outputs use the most common compression codec among the input files. If the job is rejected,
    a subclass of :class:`ErasureError` is raised and nothing is written.
    """
    require_outside_input(spark, config)
    criteria = require_valid(
        read_lines(spark, config.removal_criteria), *config.criteria_schemas
    )
    lines = read_lines(spark, config.input_directory)
    max_proportion = config.maximum_matching_proportion
    compression = detect_compression(lines)
    return split_lines(
        lines,
        criteria,
        config.outputs,
        max_proportion,
        config.count_unjudged,
        compression,
    )
