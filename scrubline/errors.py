"""Exceptions raised when an erasure is rejected."""

from pyspark.sql import DataFrame


class ErasureError(Exception):
    """An erasure was rejected before it modified any data.

    ``outcome`` is a stable error code for logs and reports.
    """

    outcome = "refused"


class BadArgumentsError(ErasureError, ValueError):
    """An argument is missing or invalid, such as a non-numeric maximum proportion."""

    outcome = "bad_arguments"


class CriteriaError(ErasureError):
    """A criteria list has invalid lines.

    ``invalid_lines`` holds all of them as ``raw_line`` and ``error_kind``, even when there are too
    many to fit in the message. It is backed by the Parquet table at ``report_path``, which exists
    until the application ends. ``counts`` maps each error kind to its line count.
    """

    def __init__(
        self,
        message: str,
        invalid_lines: DataFrame,
        report_path: str,
        counts: dict[str, int],
    ):
        super().__init__(message)
        self.invalid_lines = invalid_lines
        self.report_path = report_path
        self.counts = counts


class InvalidCriteriaError(CriteriaError):
    """Some lines of a criteria list are not valid criteria."""

    outcome = "invalid_criteria"


class InvalidSchemaCriterionError(CriteriaError):
    """At least one invalid line in a criteria list has an unparseable schema criterion."""

    outcome = "bad_schema_criterion"


class GuardViolationError(ErasureError):
    """The proportion of matching lines is at or above the configured maximum."""

    outcome = "guard_violated"

    def __init__(self, matching_lines: int, total_lines: int, maximum: float):
        self.matching_lines = matching_lines
        self.total_lines = total_lines
        self.proportion = matching_lines / total_lines
        self.maximum = maximum
        super().__init__(
            f"{matching_lines} of {total_lines} lines match, a proportion of {self.proportion}; "
            f"it has to stay below the maximum of {maximum}"
        )


class OutputExistsError(ErasureError):
    """An output directory already exists, or is the same as or nested inside another."""

    outcome = "output_exists"


class ResumeMismatchError(ErasureError):
    """An interrupted erasure is being resumed with different arguments, criteria or input files."""

    outcome = "resume_mismatch"
