"""A file-based partitioned table with crash-safe partition overwrites.

Spark's partition overwrite swaps folders one at a time, so a crash midway could lose a partition.
New data is therefore staged in a journal folder and committed from there; the next writer completes
any interrupted commit. Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from scrubline.functions.sql import literal
from scrubline.session import prepare_session, clone_session, run_concurrently
from scrubline.sources import files
from scrubline.sources.literals import create_literal_df
from scrubline.sources.scratch import checkpoint_with_metrics, temporary_folder

_log = logging.getLogger(__name__)

_JOURNAL_PREFIX = "_journal"
_PENDING_FILE = "pending.json"
_PUBLISHED_FILE = "published.json"

# A partitioned write first sorts each task's rows, which take ten times their Parquet size.
_PUBLISHED_BYTES_PER_TASK = 16 * 1024 * 1024


class PartitionedTable:
    """A Parquet or text table stored in ``<partition_column>=<value>`` folders.

    Partitions are identified by their value as a string, with an empty string representing null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        file_format: str = "parquet",
    ):
        self.spark = prepare_session(spark)
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._column = partition_column
        self._format = file_format
        # SQL expressions for a row's partition value and for the set of distinct partition values.
        self.partition = f"coalesce(CAST({partition_column} AS STRING), '')"
        self.partition_set = f"collect_set({self.partition})"

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``rows``, at most one per partition folder."""
        return rows.selectExpr(self.partition_set).first()[0]

    def prepared(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Checkpoint ``rows`` for repeated reads and return them with their partition values."""
        rows, (partitions,) = checkpoint_with_metrics(rows, self.partition_set)
        return rows, partitions

    def folders(self) -> dict[str, str]:
        """Map each existing partition value to its folder."""
        return files.list_partition_folders(self.spark, self.path, self._column)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. Files in pruned partitions are never listed."""
        if any(
            files.exists(self.spark, f"{journal}/{_PENDING_FILE}")
            for journal in self._journals()
        ):
            raise RuntimeError(
                f"{self.path} is in the middle of a replacement or an addition"
            )
        folders = self.folders()
        paths = [
            folders[name]
            for name in folders
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).format(self._format)
        reader = reader.options(basePath=self.path, pathGlobFilter="[!_]*")
        df = reader.load([*map(files.escape_glob, paths)])
        return df.fillna("", [self._column]).selectExpr(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files."""
        self._writer(rows).mode("append").save(self.path)

    def applied_changes(self) -> list[str]:
        """Return the ``change_id`` values committed by :meth:`add`."""
        return files.list_names(self.spark, f"{self.path}/_applied")

    def add(self, rows: DataFrame, change_id: str) -> None:
        """Append rows as new files, exactly once per ``change_id``."""
        if not files.exists(self.spark, self._mark(change_id)):
            with self._journal() as journal:
                self._writer(rows).save(f"{journal}/files")
                files.write_note(
                    self.spark, f"{journal}/{_PENDING_FILE}", {"added": change_id}
                )

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from this table."""
        if partitions:
            with self._journal() as journal:
                observation = Observation()
                rows = rows.observe(
                    observation, expr(f"{self.partition_set} AS partitions")
                )
                writer = rows.selectExpr(*self.schema.names).write
                writer = writer.option(
                    "parquet.block.size", _PUBLISHED_BYTES_PER_TASK // 2
                )
                writer.parquet(f"{journal}/rows")
                non_empty = observation.get["partitions"]
                change = {
                    "filled": non_empty,
                    "emptied": sorted(set(partitions).difference(non_empty)),
                }
                change |= self._before_replacement(journal, partitions)
                files.write_note(self.spark, f"{journal}/{_PENDING_FILE}", change)

    def clear(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions, keeping their folders."""
        self._overwrite_each(create_literal_df(self.spark, [], self.schema), partitions)

    def recover(self) -> None:
        """Complete any interrupted commit. Writers must call this before reading."""
        for journal in self._journals():
            self._finish(journal)
            _log.warning(
                "an interrupted run left copies of rows in %s; remove it", journal
            )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` to write few files per partition; large partitions are still split."""
        return rows.hint("rebalance", self._column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.selectExpr(*self.schema.names).write
        return writer.format(self._format).partitionBy(self._column)

    def _journals(self) -> list[str]:
        names = files.list_names(self.spark, self.path, f"{_JOURNAL_PREFIX}-*")
        return [f"{self.path}/{name}" for name in names]

    def _mark(self, change_id: str) -> str:
        return f"{self.path}/_applied/{change_id}"

    @contextmanager
    def _journal(self) -> Iterator[str]:
        """Yield a journal folder for staging a change, and commit it if the block succeeds."""
        journal = files.ManagedFolder(self.spark, self.path, _JOURNAL_PREFIX)
        try:
            yield journal.path
            self._finish(journal.path)
        finally:
            if not files.exists(self.spark, f"{journal.path}/{_PENDING_FILE}"):
                journal.remove()

    def _finish(self, journal: str) -> None:
        change = files.read_json_file(self.spark, f"{journal}/{_PENDING_FILE}")
        if change is None:
            return
        if "added" in change:
            for name in files.list_names(
                self.spark, f"{journal}/files", f"{self._column}=*"
            ):
                files.move_missing(
                    self.spark, f"{journal}/files/{name}", f"{self.path}/{name}"
                )
            files.touch(self.spark, self._mark(change["added"]))
        else:
            read_conf = {
                "spark.sql.files.maxPartitionBytes": str(_PUBLISHED_BYTES_PER_TASK)
            }
            reader = clone_session(self.spark, read_conf).read.schema(self.schema)
            staged_df = reader.parquet(files.escape_glob(f"{journal}/rows"))
            self._publish(journal, staged_df, change)
        files.rename(
            self.spark, f"{journal}/{_PENDING_FILE}", f"{journal}/{_PUBLISHED_FILE}"
        )

    def _before_replacement(self, journal: str, partitions: Collection[str]) -> dict:
        """Subclass hook that returns extra journal metadata for the partitions being replaced."""
        return {}

    def _publish(self, journal: str, rows: DataFrame, change: dict) -> None:
        self._overwrite(rows, change["filled"])
        self.clear(change["emptied"])

    def _overwrite(
        self, rows: DataFrame, partitions: Collection[str], **options: str
    ) -> None:
        """Overwrite partitions that all have data in ``rows``, in a single job where possible.

        Dynamic partition overwrite only matches Spark's canonical folder names. For a folder with a
        non-canonical name, it would create a second folder and leave the old rows in place.
        """
        folders = self.folders()
        non_canonical = {
            partition
            for partition in folders.keys() & partitions
            if folders[partition].rpartition("/")[2]
            != files.partition_name(self.spark, self._column, partition)
        }
        if canonical := sorted(set(partitions) - non_canonical):
            writer = self._writer(rows.filter(expr(self.partition).isin(canonical)))
            writer.mode("overwrite").save(
                self.path, partitionOverwriteMode="DYNAMIC", **options
            )
        self._overwrite_each(rows, non_canonical, **options)

    def _overwrite_each(
        self, rows: DataFrame, partitions: Collection[str], **options: str
    ) -> None:
        def overwrite_partition(partition: str) -> None:
            partition_df = rows.filter(expr(self.partition) == partition).drop(
                self._column
            )
            _overwrite_folder(partition_df, folders[partition], self._format, options)

        folders = self.folders() if partitions else {}
        run_concurrently(
            self.spark,
            [
                partial(overwrite_partition, name)
                for name in folders.keys() & partitions
            ],
        )


def _overwrite_folder(
    rows: DataFrame, folder: str, file_format: str, options: dict
) -> None:
    """Overwrite a folder. If its name has a colon, Spark can only do so as a table partition."""
    if ":" not in folder.rpartition("/")[2]:
        rows.write.save(folder, file_format, "overwrite", **options)
        return
    spark = rows.sparkSession
    temp_table = f"scrubline_{uuid.uuid4().hex}"
    location = literal(files.qualify_path(spark, folder))
    with temporary_folder(spark) as table_path:
        empty_df = rows.limit(0).withColumn("part", lit(0))
        empty_df.write.saveAsTable(
            temp_table, file_format, partitionBy="part", path=table_path, **options
        )
        try:
            spark.sql(
                f"ALTER TABLE {temp_table} ADD PARTITION (part = 0) LOCATION {location}"
            )
            spark.sql(
                f"INSERT OVERWRITE {temp_table} PARTITION (part = 0) TABLE {{rows}}",
                rows=rows,
            )
        finally:
            spark.sql(f"DROP TABLE {temp_table}")
