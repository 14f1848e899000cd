"""Republish flat erasure output as an archive partitioned by run, on any storage backend."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.errors import BadArgumentsError
from scrubline.functions import fields
from scrubline.functions.sql import let
from scrubline.layout import FIELD_BY_NAME
from scrubline.sources import files, publishing
from scrubline.sources.text import (
    RUN_FOLDER_KEY,
    detect_compression,
    list_runs,
    read_lines,
    read_runs,
    write_runs,
)

UNKNOWN_RUN = "unknown"

_LOAD_TIME = FIELD_BY_NAME["etl_tstamp"]


def with_run_id(lines: DataFrame) -> DataFrame:
    """Add a ``run_id`` column derived from the load timestamp, even for malformed lines."""
    load_time = f"get({fields.split_line('raw_line', _LOAD_TIME.position + 2)}, {_LOAD_TIME.position})"
    formatted = "translate(substring_index(load_time, '.', 1), ' :', '--')"
    run_id = f"IF({fields.is_valid_for_type(_LOAD_TIME.type, 'load_time')}, {formatted}, '{UNKNOWN_RUN}')"
    return lines.selectExpr("*", f"{let('load_time', load_time, run_id)} AS run_id")


def republish(
    spark: SparkSession, flat_folder: str, archive: str, max_files: int | None = None
) -> bool:
    """Partition a flat folder by run into a new archive, and return whether it is complete.

    Lines are first written to a hidden staging folder, without a shuffle. The staged files are then
    moved one by one, and each folder is marked complete after its last file. If a call is
    interrupted or reaches ``max_files``, the next call resumes and skips completed folders.
    The archive uses the most common compression codec among the input files.
    """
    if files.is_inside(spark, archive, flat_folder):
        raise BadArgumentsError(f"the archive {archive} lies inside the input folder")
    if publishing.is_complete(spark, archive):
        return True

    def stage_runs(staging_folder: str) -> None:
        lines = read_lines(spark, flat_folder)
        write_runs(with_run_id(lines), staging_folder, detect_compression(lines))

    with publishing.staged_output(spark, archive, stage_runs) as staging_folder:
        moved_count = 0
        for source in list_runs(spark, staging_folder).values():
            target = f"{archive}/{source.rpartition('/')[2]}"
            if publishing.is_complete(spark, target):
                continue
            for name in files.list_missing_names(spark, source, target):
                if moved_count == max_files:
                    return False
                files.rename(spark, f"{source}/{name}", f"{target}/{name}")
                moved_count += 1
            if moved_count == max_files:
                return False
            publishing.mark_complete(spark, target)
        publishing.mark_complete(spark, archive)
    return True


def read_complete_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Read ``run_id`` and ``raw_line`` from the archive's run folders that are marked complete."""
    folders = publishing.list_complete_partitions(spark, archive, RUN_FOLDER_KEY)
    return read_runs(spark, archive, list(folders.values()))
