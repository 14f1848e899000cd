"""Keyed writes to a partitioned table. Each operation accesses only the given ``partitions``.

These must include the partitions of all changed rows. Operations are safe to retry after a crash.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from scrubline.operators.lookup import Lookup
from scrubline.sources.partitioned import PartitionedTable


def insert_missing(
    table: PartitionedTable,
    rows: DataFrame,
    partitions: Collection[str],
    keys: Sequence[str],
) -> None:
    """Append the rows whose key is not already in the table."""
    table.recover()
    if partitions:
        table.append(
            rows.join(table.read(partitions).select(*keys), list(keys), "left_anti")
        )


def move_rows(
    key_lookup: Lookup,
    partitions: Collection[str],
    source: PartitionedTable,
    target: PartitionedTable,
) -> None:
    """Move the rows with the given keys, copying before deleting so that a crash loses no data."""
    source.recover()
    rows = source.read(partitions)
    insert_missing(
        target, key_lookup.join(rows, "left_semi"), partitions, key_lookup.keys
    )
    source.replace(partitions, key_lookup.unpartnered(rows))
