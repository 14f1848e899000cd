"""Base classes for streaming jobs, providing checkpointing and record deduplication."""

from abc import ABC, abstractmethod
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scrubline.operators.deliveries import DeliveryLedger, filter_new_records
from scrubline.session import prepare_session, run_concurrently
from scrubline.sources.scratch import checkpoint, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and outputs in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume from the checkpoint. ``trigger`` is passed to ``writeStream.trigger``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self._process_without_trace).start()

    def _process_without_trace(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process_batch(batch_df, batch_id)

    @abstractmethod
    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the same batch after a failure."""


class RecordJob(StreamJob):
    """A job that deduplicates feed records, processing each ``record_id`` in exactly one batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = DeliveryLedger(spark, f"{folder}/deliveries")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch against earlier batches and store the new records."""
        seen_records = self._ledger.taken(batch_df, col("batch") != str(batch_id))
        new_records = checkpoint(filter_new_records(self.judge(batch_df), seen_records))
        # A replayed batch ignores its own ledger entries, so a crash in either write is safe.
        update_ledger = partial(self._ledger.enter, new_records, str(batch_id))
        run_concurrently(
            self.spark, [partial(self.store, new_records, batch_id), update_ledger]
        )

    def judge(self, batch_df: DataFrame) -> DataFrame:
        """Transform the batch for :meth:`store`, keeping ``record_id`` and ``run_id``."""
        return batch_df

    @abstractmethod
    def store(self, records: DataFrame, batch_id: int) -> None:
        """Write the outputs for new records. Must be idempotent for a given batch."""
