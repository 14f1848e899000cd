"""Deduplicate records that a feed redelivers, no matter how late they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from scrubline.sources.partitioned import PartitionedTable


class DeliveryLedger:
    """Tracks the ids of ingested records and the batch that ingested each.

    Redelivery can happen at any time, so streaming deduplication state could never expire.
    Duplicates share a ``run_id``, so the ledger is stored on disk, partitioned by run, and each
    batch reads only the partitions for its own runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "record_id bigint, batch string, run_id string"
        self._table = PartitionedTable(spark, path, schema, "run_id")

    def taken(self, records: DataFrame, batch_filter: Column) -> DataFrame:
        """Return the ids ingested for the runs in ``records``, filtered by ``batch_filter``."""
        entries = self._table.read(self._table.partitions_of(records))
        return entries.filter(batch_filter).select("record_id")

    def enter(self, records: DataFrame, batch: str) -> None:
        """Mark ``records`` as ingested by ``batch``."""
        entries = records.select("record_id", "run_id", lit(batch).alias("batch"))
        self._table.append(self._table.clustered(entries))


def deduplicate_records(deliveries: DataFrame) -> DataFrame:
    """Keep one row per ``record_id``; all deliveries of a record are identical."""
    return deliveries.dropDuplicates(["record_id"])


def filter_new_records(records: DataFrame, ingested_ids: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` that has not been ingested yet."""
    return deduplicate_records(records).join(ingested_ids, "record_id", "left_anti")
