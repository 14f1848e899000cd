"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scrubline.queries import (
    aftercare,
    audits,
    criteria,
    erasure,
    hits,
    identifiers,
    impact,
    inspection,
    learning,
    requests,
    streams,
    variants,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    inspection,
    criteria,
    hits,
    impact,
    erasure,
    variants,
    aftercare,
    audits,
    requests,
    identifiers,
    streams,
    learning,
)

# Register every public function defined in the query modules.
QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
