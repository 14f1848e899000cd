"""Per-run match rate guard: publish a run's retained lines, or hold the whole run for review."""

from collections.abc import Collection
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from scrubline.operators.deliveries import deduplicate_records
from scrubline.operators.matching import Matcher
from scrubline.operators.upserts import insert_missing
from scrubline.session import run_concurrently
from scrubline.sources import files
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.scratch import checkpoint, scratch_scope
from scrubline.sources.tables import SCHEMAS
from scrubline.streaming.base import StreamJob

_RECORD_SCHEMA = SCHEMAS["incoming_lines"]
_FLAGGED_SCHEMA = f"{_RECORD_SCHEMA}, matched boolean"
_MATCH_STATUS_SCHEMA = "record_id bigint, matched boolean, run_id string"

_HELD, _RELEASED = "held", "released"
_SETTLED = "settled"


class RunGuard(StreamJob):
    """Buffers each run's records, then holds or releases the run once a later run starts.

    Each record is stored once: in ``intake`` while its run is the latest, then in ``held`` or, for
    a released run, in ``published`` or ``withheld``. A late record causes its whole run to be
    re-evaluated, and moved if the outcome changes. This is the only reason that matching records
    of released runs are withheld instead of dropped; :meth:`close_runs` deletes them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, criteria: DataFrame, maximum: float
    ):
        super().__init__(spark, folder)
        self._matcher = Matcher(criteria)
        self._maximum = maximum
        self._tally = PartitionedTable(
            spark, f"{folder}/tally", _MATCH_STATUS_SCHEMA, "run_id"
        )
        self.intake = PartitionedTable(
            spark, f"{folder}/intake", _FLAGGED_SCHEMA, "run_id"
        )
        self.published = PartitionedTable(
            spark, f"{folder}/published", _RECORD_SCHEMA, "run_id"
        )
        self.withheld = PartitionedTable(
            spark, f"{folder}/withheld", _FLAGGED_SCHEMA, "run_id"
        )
        self.held = PartitionedTable(
            spark, f"{folder}/review", _FLAGGED_SCHEMA, "run_id"
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count the records, then hold or release each changed or pending run that is not open."""
        records, changed_runs = self._tally.prepared(
            deduplicate_records(self._matcher.flag(batch))
        )
        insert_missing(self._tally, records, changed_runs, ["record_id"])
        all_runs = self._tally.folders().keys()
        pending_runs = all_runs - self._marked(_SETTLED)
        open_runs = pending_runs & {max(all_runs, default="")}
        open_records = records.filter(col("run_id").isin(open_runs))
        insert_missing(
            self.intake,
            open_records,
            open_runs.intersection(changed_runs),
            ["record_id"],
        )
        self._settle(pending_runs.union(changed_runs) - open_runs, records)

    def close_runs(self, run_ids: Collection[str] | None = None) -> None:
        """Finalize the outcomes of the given runs (default: all) and delete their withheld records.

        Call this only while the stream is stopped. Records that arrive afterwards follow their
        run's final outcome, and matching records of a released run are dropped.
        """
        known_runs = self._tally.folders().keys()
        runs_to_close = set(known_runs if run_ids is None else known_runs & run_ids)
        with scratch_scope(self.spark):
            self._settle(runs_to_close - self._marked(_SETTLED), self.intake.read([]))
        held_runs = self._held_among(runs_to_close)
        self._mark(_HELD, held_runs)
        self._mark(_RELEASED, runs_to_close - held_runs)
        self.withheld.clear(
            self.withheld.partitions_of(self.withheld.read(runs_to_close))
        )

    def verdicts(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Return each run's current counts and ``outcome`` (held or released)."""
        by_run = self._tally.read(run_ids).groupBy("run_id")
        counts = by_run.agg(
            count("*").alias("record_count"),
            count_if("matched").alias("matching_records"),
        )
        proportion = col("matching_records") / col("record_count")
        outcome = when(proportion >= self._maximum, _HELD).otherwise(_RELEASED)
        for final_state in (_HELD, _RELEASED):
            outcome = when(
                col("run_id").isin(self._marked(final_state)), final_state
            ).otherwise(outcome)
        return counts.withColumns({"proportion": proportion, "outcome": outcome})

    def _held_among(self, run_ids: Collection[str]) -> set[str]:
        held_verdicts = self.verdicts(run_ids).filter(col("outcome") == _HELD)
        return set(self._tally.partitions_of(held_verdicts))

    def _settle(self, run_ids: set[str], new_records: DataFrame) -> None:
        """Route records by run outcome, copying before deleting so an interruption loses no data."""
        if not run_ids:
            return
        held_runs = self._held_among(run_ids)
        released_runs = run_ids - held_runs
        source_partitions = {
            self.intake: run_ids,
            self.published: held_runs,
            self.withheld: held_runs,
            self.held: released_runs,
        }
        records_to_move = new_records
        for table, runs in source_partitions.items():
            records_to_move = records_to_move.unionByName(
                table.read(runs), allowMissingColumns=True
            )
        records_to_move = checkpoint(
            deduplicate_records(records_to_move.fillna({"matched": False}))
        )

        def write_records(
            table: PartitionedTable, runs: set[str], condition: str
        ) -> None:
            records = records_to_move.filter(col("run_id").isin(runs)).filter(condition)
            insert_missing(table, records, runs, ["record_id"])

        writes = [
            partial(write_records, self.held, held_runs, "true"),
            partial(write_records, self.published, released_runs, "NOT matched"),
            partial(
                write_records,
                self.withheld,
                released_runs - self._marked(_RELEASED),
                "matched",
            ),
        ]
        run_concurrently(self.spark, writes)
        for table, runs in source_partitions.items():
            table.clear(runs)
        self._mark(_SETTLED, run_ids)

    def _marked(self, state: str) -> set[str]:
        return set(
            files.list_partition_folders(
                self.spark, f"{self.folder}/runs/{state}", "run_id"
            )
        )

    def _mark(self, state: str, run_ids: set[str]) -> None:
        for run_id in run_ids - self._marked(state):
            files.touch(
                self.spark,
                f"{self.folder}/runs/{state}/run_id={quote(run_id, safe='')}",
            )
