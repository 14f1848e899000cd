"""Launch the erasure job from stored arguments, returning rejections instead of raising them."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from scrubline.errors import ErasureError
from scrubline.jobs.erasure import ErasureConfig, ErasureReport, run_erasure


@dataclass(frozen=True)
class LaunchResult:
    """Result of a launch: the job's report, or the error if the job was rejected."""

    report: ErasureReport | None = None
    refusal: ErasureError | None = None

    @property
    def outcome(self) -> str:
        """``done`` on success, otherwise the error's outcome code."""
        return self.refusal.outcome if self.refusal else "done"


def launch(spark: SparkSession, **arguments: str | None) -> LaunchResult:
    """Run the job from raw string arguments. Errors other than :class:`ErasureError` propagate."""
    try:
        return LaunchResult(
            report=run_erasure(spark, ErasureConfig.from_arguments(**arguments))
        )
    except ErasureError as error:
        return LaunchResult(refusal=error)
