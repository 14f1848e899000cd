"""A keyed merge-on-read table whose upsert cost scales with the change, not the table size."""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from scrubline.sources import files
from scrubline.sources.partitioned import PartitionedTable

_MIN_LAYERS_TO_COMPACT = 8
_MAX_LAYERS = 256


class LayeredTable:
    """A table that appends a layer of files per upsert and merges rows by key on read.

    ``combine`` merges rows into the table's current state, and must give the same result on raw and
    partially merged input. Rows are hashed by key into ``buckets``, so that looking up a few keys
    opens few files; an existing table keeps its original bucket count.

    Layers are compacted when the table doubles in size or has too many of them, which keeps write
    amplification low. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._combine = combine
        self._layers = PartitionedTable(spark, path, f"{schema}, bucket int", "bucket")
        self._columns = self._layers.schema.names[:-1]
        layout_path = f"{path}/_layout.json"
        if not files.exists(spark, layout_path):
            files.write_note(spark, layout_path, {"buckets": buckets})
        buckets = files.read_json_file(spark, layout_path)["buckets"]
        self._bucket = f"int(pmod(xxhash64({', '.join(keys)}), {buckets}))"
        # SQL aggregate over the key columns that collects the bucket IDs to pass to ``read``.
        self.bucket_set = f"collect_set(string({self._bucket}))"

    def recover(self) -> None:
        """Complete any interrupted commit. Writers must call this before reading."""
        self._layers.recover()

    def applied_changes(self) -> list[str]:
        """Complete any interrupted commit and return the IDs of all applied upserts."""
        self._layers.recover()
        return self._layers.applied_changes()

    def upsert(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append ``df`` as a layer and compact if needed. Idempotent for a given ``change_id``."""
        self._layers.recover()
        self._layers.add(self._arranged(df), change_id or uuid.uuid4().hex)
        version = len(self._layers.applied_changes())
        size_files = files.list_partition_folders(
            self._spark, f"{self._path}/_sizes", "changes"
        )
        if not size_files:
            self._note_size()
            return
        base_version = max(map(int, size_files))
        has_doubled = self._size() >= 2 * files.read_json_file(
            self._spark, size_files[str(base_version)]
        )
        if version - base_version >= (
            _MIN_LAYERS_TO_COMPACT if has_doubled else _MAX_LAYERS
        ):
            self.compact()

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Return the merged rows, optionally restricted to ``buckets``."""
        return self._combine(self._layers.read(buckets).drop("bucket")).select(
            *self._columns
        )

    def compact(self) -> None:
        """Merge all layers into one, dropping superseded rows."""
        self._layers.recover()
        self._layers.replace(
            self._layers.folders().keys(), self._arranged(self._layers.read())
        )
        self._note_size()

    def _arranged(self, df: DataFrame) -> DataFrame:
        merged_df = self._combine(df.select(*self._columns))
        return self._layers.clustered(
            merged_df.selectExpr(*self._columns, f"{self._bucket} bucket")
        )

    def _size(self) -> int:
        return files.total_bytes(self._spark, self._path)

    def _note_size(self) -> None:
        size_file = f"{self._path}/_sizes/changes={len(self._layers.applied_changes())}"
        if not files.exists(self._spark, size_file):
            files.write_note(self._spark, size_file, self._size())
