"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# The folder name under which Spark stores a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape the characters in a path that Spark's readers would treat as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of direct children matching a glob; empty if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path, _hadoop_class(spark, "GlobFilter")(pattern))
    return sorted(status.getPath().getName() for status in statuses)


def list_folders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> set[str]:
    """Return the names of the direct subfolders that contain ``file_name``."""
    fs, pattern = _get_fs_and_path(spark, f"{escape_glob(folder)}/*/{file_name}")
    statuses = fs.globStatus(pattern) or ()
    return {status.getPath().getParent().getName() for status in statuses}


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's canonical partition folder name. Other encodings read as the same value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map partition values to their ``column=value`` folders, using an empty string for null."""
    paths = {}
    for name in list_names(spark, folder, f"{column}=*"):
        value = name.partition("=")[2]
        paths["" if value == _NULL_PARTITION else unquote(value)] = f"{folder}/{name}"
    return paths


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` exists. Atomic on HDFS and POSIX systems."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def list_missing_names(spark: SparkSession, source: str, target: str) -> list[str]:
    """Return the sorted names that exist in ``source`` but not in ``target``."""
    return sorted(set(list_names(spark, source)).difference(list_names(spark, target)))


def move_missing(spark: SparkSession, source: str, target: str) -> None:
    """Move files from ``source`` to ``target``, skipping those that already exist there."""
    for name in list_missing_names(spark, source, target):
        rename(spark, f"{source}/{name}", f"{target}/{name}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder, unless ``target`` already exists."""
    if not exists(spark, target):
        delete_source = False
        hadoop_conf = spark._jsc.hadoopConfiguration()
        copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
        _hadoop_class(spark, "FileUtil").copy(*copy_args, delete_source, hadoop_conf)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


class ManagedFolder:
    """Creates and owns a uniquely named folder. The library only ever deletes from these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def rename(self, path: str) -> None:
        """Rename the folder to ``path``, which must not exist."""
        rename(self._spark, self.path, path)
        self.path, self._location = path, _get_fs_and_path(self._spark, path)[1]

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_part(self, path: str) -> bool:
        """Delete ``path`` and return True if it is inside this folder; otherwise return False."""
        is_managed = is_inside(self._spark, path, self.path)
        if is_managed:
            self._file_system.delete(_get_fs_and_path(self._spark, path)[1], True)
        return is_managed

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


@contextmanager
def atomic_output_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``path`` if the block succeeds."""
    staging_folder = ManagedFolder(
        spark, qualify_path(spark, path).rpartition("/")[0], "_unfinished"
    )
    try:
        yield f"{staging_folder.path}/content"
        rename(spark, f"{staging_folder.path}/content", path)
    finally:
        staging_folder.remove()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    with atomic_output_path(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(content)


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically."""
    write_file(spark, path, json.dumps(content).encode())


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file written by :func:`write_note`, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
