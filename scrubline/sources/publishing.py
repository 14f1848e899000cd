"""Exactly-once folder writes on any storage backend.

Object stores rename a folder by copying its files one by one, which is not atomic. A folder is
therefore complete only once it has a completion marker, which is written after all its files. Until
then, the remaining files stay in a staging folder so that a retry can move them.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

from scrubline.errors import OutputExistsError
from scrubline.sources import files

COMPLETION_MARKER = "_COMPLETE"

_log = logging.getLogger(__name__)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a completion marker."""
    return files.exists(spark, f"{folder}/{COMPLETION_MARKER}")


def list_complete_partitions(
    spark: SparkSession, parent: str, column: str
) -> dict[str, str]:
    """Return the completed ``column=value`` folders under ``parent``, keyed by partition value."""
    completed = files.list_folders_containing(spark, parent, COMPLETION_MARKER)
    folders = files.list_partition_folders(spark, parent, column)
    return {
        value: path
        for value, path in folders.items()
        if path.rpartition("/")[2] in completed
    }


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker to a folder."""
    files.touch(spark, f"{folder}/{COMPLETION_MARKER}")


def publish(spark: SparkSession, staging_path: str, folder: str) -> None:
    """Move fully staged output to ``folder`` and mark it complete. Safe to retry if interrupted."""
    if files.exists(spark, folder):
        files.move_missing(spark, staging_path, folder)
    else:
        files.rename(spark, staging_path, folder)
    mark_complete(spark, folder)


@contextmanager
def staged_output(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> Iterator[str]:
    """Yield a hidden staging folder next to ``target``, filled by ``write`` in this or a prior run.

    The folder is kept for a retry unless the block marks ``target`` complete. An existing ``target``
    with no staged output raises an error, because its missing files cannot be determined.
    """
    parent, _, name = files.qualify_path(spark, target).rpartition("/")
    prefix = f"_draft-{sha256(name.encode()).hexdigest()[:16]}"
    for staging_name in files.list_names(spark, parent, f"{prefix}-*"):
        leftover_path = f"{parent}/{staging_name}"
        _log.warning(
            "an interrupted run left %s; remove it once %s is complete",
            leftover_path,
            target,
        )
        if is_complete(spark, leftover_path):
            yield f"{leftover_path}/content"
            if is_complete(spark, target):
                files.rename(
                    spark,
                    f"{leftover_path}/{COMPLETION_MARKER}",
                    f"{leftover_path}/_PUBLISHED",
                )
            return
    if files.exists(spark, target):
        raise OutputExistsError(f"{target} exists, but is not marked as complete")

    staging_folder = files.ManagedFolder(spark, parent, prefix)
    try:
        write(f"{staging_folder.path}/content")
    except BaseException:
        staging_folder.remove()
        raise
    mark_complete(spark, staging_folder.path)
    yield f"{staging_folder.path}/content"
    if is_complete(spark, target):
        staging_folder.remove()


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging path and publish it to ``folder``, unless already complete."""
    if not is_complete(spark, folder):
        with staged_output(spark, folder, write) as staging_path:
            publish(spark, staging_path, folder)
