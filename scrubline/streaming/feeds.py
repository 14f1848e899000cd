"""Stream incoming Parquet files from a folder, and replay stored tables as file streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scrubline.sources import files


def read_feed(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read the Parquet files arriving in a folder or its subfolders as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


class ReplayedFeed:
    """Replays a stored table as a stream, split into equal time intervals delivered one by one."""

    def __init__(
        self, df: DataFrame, time_column: str, folder: str, num_deliveries: int
    ):
        self._spark = df.sparkSession
        self._folder = folder
        epoch_seconds = unix_seconds(time_column)
        min_ts, max_ts = (
            df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).collect()[0]
        )
        delivery_index = floor(
            (epoch_seconds - min_ts) * num_deliveries / (max_ts - min_ts + 1)
        )
        # File streams ignore folders whose names begin with an underscore.
        writer = df.withColumn("delivery", delivery_index).write.partitionBy("delivery")
        writer.parquet(f"{folder}/_waiting")
        self.stream = read_feed(self._spark, folder, df.schema)

    def deliver(self, delivery_index: int) -> None:
        """Make the delivery with the given zero-based index visible to the stream."""
        staging_path = f"{self._folder}/_waiting/delivery={delivery_index}"
        if files.exists(self._spark, staging_path):
            files.rename(
                self._spark, staging_path, f"{self._folder}/delivery-{delivery_index}"
            )


def replay(
    feeds: Sequence[ReplayedFeed],
    start_query: Callable[[], StreamingQuery],
    delivery_groups: Sequence[Sequence[int]],
) -> None:
    """Run a job over replayed feeds, starting and stopping the query for each delivery group."""
    for delivery_indices in delivery_groups:
        query = None
        try:
            for delivery_index in delivery_indices:
                for feed in feeds:
                    feed.deliver(delivery_index)
                query = query or start_query()
                query.processAllAvailable()
        finally:
            if query:
                query.stop()
