"""The proportion guard, which prevents an overly broad criterion from emptying an archive."""

import math
import re

from scrubline.errors import BadArgumentsError, GuardViolationError
from scrubline.functions.fields import DOUBLE_PATTERN


def parse_maximum(text: str) -> float:
    """Parse a user-supplied maximum proportion, which must be a finite decimal number."""
    if not re.fullmatch(DOUBLE_PATTERN, text) or math.isinf(float(text)):
        raise BadArgumentsError(f"the maximum proportion is not a number: {text!r}")
    return float(text)


def proportion(matching_lines: int, total_lines: int) -> float | None:
    """Return the fraction of lines that match, or None if there are no lines."""
    return matching_lines / total_lines if total_lines else None


def passes_guard(matching_lines: int, total_lines: int, maximum: float) -> bool:
    """Return whether the proportion is strictly below the maximum. Empty input always passes."""
    match_ratio = proportion(matching_lines, total_lines)
    return match_ratio is None or match_ratio < maximum


def check_guard(matching_lines: int, total_lines: int, maximum: float) -> None:
    """Raise :class:`GuardViolationError` unless the counts pass the guard."""
    if not passes_guard(matching_lines, total_lines, maximum):
        raise GuardViolationError(matching_lines, total_lines, maximum)
