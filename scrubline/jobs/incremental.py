"""Scheduled incremental erasure that skips run folders completed by an earlier pass."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scrubline.jobs.erasure import MATCHING, NON_MATCHING
from scrubline.operators.matching import Matcher
from scrubline.sources import files
from scrubline.sources.batches import BatchLog
from scrubline.sources.literals import create_literal_df
from scrubline.sources.text import (
    detect_compression,
    list_runs,
    read_runs,
    text_writer_options,
)

_LEDGER_SCHEMA = "source_name string, run_id string, pass_no int"
_OUTPUT_SCHEMA = "raw_line string, side string, source_name string, run_id string"


class IncrementalErasure:
    """A ledger of processed runs, with their lines in ``side=/source_name=/run_id=`` text partitions.

    A run is recorded in the ledger only after its matching and non-matching lines are written. A
    pass that fails before then is safe to retry: it overwrites its runs' partitions, so no lines
    are duplicated. Each pass writes with the most common compression codec among its input files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._lines_folder = f"{folder}/lines"
        self.ledger = BatchLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def run_pass(
        self, sources: Mapping[str, str], matcher: Matcher, pass_no: int
    ) -> int:
        """Split the unprocessed runs of the text archives in ``sources``; return the run count."""
        folders = {
            (source_name, run_id): path
            for source_name, archive in sources.items()
            for run_id, path in list_runs(self._spark, archive).items()
        }
        all_runs = create_literal_df(
            self._spark, list(folders), "source_name string, run_id string"
        )
        unprocessed_runs = all_runs.join(
            self.ledger.read(), all_runs.columns, "left_anti"
        )
        new_runs = sorted(map(tuple, unprocessed_runs.collect()))
        if not new_runs:
            return 0

        def read_new_lines(source_name: str) -> DataFrame:
            paths = [folders[run] for run in new_runs if run[0] == source_name]
            lines = read_runs(self._spark, sources[source_name], paths)
            return lines.withColumn("source_name", lit(source_name))

        lines = reduce(
            DataFrame.union, map(read_new_lines, sorted({name for name, _ in new_runs}))
        )
        side = when(col("matched"), MATCHING).otherwise(NON_MATCHING)
        writer = matcher.flag(lines).withColumn("side", side).drop("matched").write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
        writer = writer.options(**text_writer_options(detect_compression(lines)))
        writer.partitionBy("side", "source_name", "run_id").text(self._lines_folder)

        entries = create_literal_df(
            self._spark, [(*run, pass_no) for run in new_runs], _LEDGER_SCHEMA
        )
        self.ledger.write(entries.coalesce(1), len(self.ledger.batches()))
        return len(new_runs)

    def lines(self) -> DataFrame:
        """Return all lines written so far, with ``side``, ``source_name`` and ``run_id``."""
        if not files.exists(self._spark, self._lines_folder):
            return create_literal_df(self._spark, [], _OUTPUT_SCHEMA)
        return (
            self._spark.read.schema(_OUTPUT_SCHEMA).text(self._lines_folder).fillna("")
        )
