"""An append-only table with exactly-once writes per batch ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scrubline.sources import files
from scrubline.sources.literals import create_literal_df
from scrubline.sources.publishing import list_complete_partitions, write_once


class BatchLog:
    """A Parquet table of ``batch=<number>`` partitions, each visible only once fully written."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self.path = path

    def batches(self) -> list[int]:
        """Return the IDs of the completed batches in ascending order."""
        return sorted(
            map(int, list_complete_partitions(self._spark, self.path, "batch"))
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping it if an earlier attempt already completed."""
        write_fn = df.select(*self._schema.names).write.parquet
        write_once(self._spark, f"{self.path}/batch={batch_id}", write_fn)

    def read(self) -> DataFrame:
        """Read the rows of all completed batches."""
        partition_paths = list_complete_partitions(
            self._spark, self.path, "batch"
        ).values()
        if not partition_paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(files.escape_glob, partition_paths)
        )
