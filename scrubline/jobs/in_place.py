"""In-place erasure that rewrites only the archive partitions containing matching lines."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from scrubline.errors import BadArgumentsError
from scrubline.functions import fields
from scrubline.functions.times import utc_date
from scrubline.layout import FIELDS, Field
from scrubline.operators.events import well_formed_events
from scrubline.operators.guard import check_guard
from scrubline.operators.matching import Matcher
from scrubline.sources import files
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.scratch import scratch_scope
from scrubline.sources.text import (
    CODECS,
    NO_COMPRESSION,
    RUN_FOLDER_KEY,
    text_writer_options,
)

# Spark cannot split one task's output to a shuffle partition, and a task may read a single day.
# Salt each day to avoid skew, keeping blocks of adjacent lines together so they compress well.
_DAY_PARTITION_SALT = "pmod(xxhash64(line_id DIV 1024), 16)"


@dataclass(frozen=True)
class RewriteReport:
    """Line counts and rewritten partitions of an in-place erasure."""

    total_lines: int
    matching_lines: int
    rewritten: list[str]


def _delete_matched(
    table: PartitionedTable, flagged: DataFrame, max_proportion: float
) -> RewriteReport:
    partition_counts = flagged.groupBy(expr(table.partition).alias("name")).agg(
        count("*").alias("total"), count_if("matched").alias("matching")
    )
    summary = partition_counts.selectExpr(
        "coalesce(sum(total), 0)",
        "coalesce(sum(matching), 0)",
        "sort_array(collect_list(name) FILTER (WHERE matching > 0))",
    )
    report = RewriteReport(*summary.collect()[0])
    check_guard(report.matching_lines, report.total_lines, max_proportion)
    affected = flagged.filter(expr(table.partition).isin(report.rewritten))
    table.replace(report.rewritten, affected.filter("NOT matched"))
    return report


class _RunPartitionedArchive(PartitionedTable):
    """A text archive that preserves each run's marker files and compression codec on rewrite."""

    def __init__(self, spark: SparkSession, archive: str):
        schema = f"raw_line string, {RUN_FOLDER_KEY} string"
        super().__init__(spark, archive, schema, RUN_FOLDER_KEY, "text")

    def _before_replacement(self, journal: str, partitions: Collection[str]) -> dict:
        folders, codecs = self.folders(), {}
        for run_id in partitions:
            folder, codecs[run_id] = folders[run_id], NO_COMPRESSION
            for name in files.list_names(self.spark, folder):
                if name.startswith(("_", ".")):
                    backup_path = (
                        f"{journal}/markers/{folder.rpartition('/')[2]}/{name}"
                    )
                    files.copy(self.spark, f"{folder}/{name}", backup_path)
                else:
                    codecs[run_id] = CODECS.get(name.rpartition(".")[2], codecs[run_id])
        return {"codecs": codecs}

    def _publish(self, journal: str, df: DataFrame, change: dict) -> None:
        for codec in set(change["codecs"].values()):
            run_ids = [
                run_id
                for run_id in change["filled"]
                if change["codecs"][run_id] == codec
            ]
            self._overwrite(df, run_ids, **text_writer_options(codec))
        self.clear(change["emptied"])
        markers = f"{journal}/markers"
        for folder in files.list_names(self.spark, markers):
            for name in files.list_names(self.spark, f"{markers}/{folder}"):
                files.copy(
                    self.spark,
                    f"{markers}/{folder}/{name}",
                    f"{self.path}/{folder}/{name}",
                )


def erase_runs(
    spark: SparkSession, archive: str, criteria: DataFrame, max_proportion: float
) -> RewriteReport:
    """Delete matching lines from a text archive by rewriting the affected ``run=`` partitions.

    The guard is checked against the whole archive before any change. A rewritten partition keeps
    its folder name, marker files and compression codec. After a crash, the next call first
    completes the interrupted rewrite.
    """
    visible = files.list_names(spark, archive, "[!_.]*")
    if unexpected := [
        name for name in visible if not name.startswith(f"{RUN_FOLDER_KEY}=")
    ]:
        raise BadArgumentsError(
            f"{unexpected[0]} is no run folder, and its lines would be missed"
        )
    if not files.exists(spark, archive):
        raise BadArgumentsError(f"there is no archive at {archive}")
    table = _RunPartitionedArchive(spark, archive)
    if len(table.folders()) < len(visible):
        raise BadArgumentsError("two folders spell the same run id in different ways")
    table.recover()
    with scratch_scope(spark):
        return _delete_matched(
            table, Matcher(criteria).flag(table.read()), max_proportion
        )


def _format_event_line(included: Collection[Field]) -> str:
    """Build a TSV line expression from the ``included`` typed columns, leaving the rest empty."""
    field_exprs = (
        (
            f"coalesce({fields.format_field(field.type, field.name)}, '')"
            if field in included
            else "''"
        )
        for field in FIELDS
    )
    return f"concat_ws('\\t', {', '.join(field_exprs)})"


class TypedEventTable(PartitionedTable):
    """Well-formed events (``line_id``, 131 typed fields) as Parquet partitioned by ``event_day``."""

    def __init__(self, spark: SparkSession, path: str):
        fields_ddl = ", ".join(
            f"{field.name} {fields.sql_type(field.type)}" for field in FIELDS
        )
        super().__init__(
            spark, path, f"line_id bigint, {fields_ddl}, event_day date", "event_day"
        )

    def load(self, lines: DataFrame) -> None:
        """Append the well-formed lines, partitioned by the UTC date of ``collector_tstamp``."""
        events = well_formed_events(lines, "line_id", *(field.name for field in FIELDS))
        dated_events = events.withColumn(
            "event_day", expr(utc_date("collector_tstamp"))
        )
        salted_events = dated_events.withColumn("day_slice", expr(_DAY_PARTITION_SALT))
        self.append(salted_events.hint("rebalance", "event_day", "day_slice"))

    def erase(self, criteria: DataFrame, max_proportion: float) -> RewriteReport:
        """Delete the rows whose raw line would match the criteria.

        Matching reads only the columns referenced by the criteria.
        """
        self.recover()
        with scratch_scope(self.spark):
            matcher = Matcher(criteria)
            events = self.read().selectExpr(
                "*", f"{_format_event_line(matcher.fields)} AS raw_line"
            )
            return _delete_matched(self, matcher.flag(events), max_proportion)
