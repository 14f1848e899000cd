"""Helpers to stage warehouse tables as text input for the erasure job and read its output."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scrubline.sources import files
from scrubline.sources.literals import create_literal_df
from scrubline.sources.scratch import temporary_folder
from scrubline.sources.tables import Warehouse
from scrubline.sources.text import (
    SCRATCH_COMPRESSION,
    read_lines,
    write_lines,
    write_runs,
)


def stage_runs(lines: DataFrame, archive: str) -> None:
    """Write compressed event lines to run folders.

    Uncompressed text would be many times larger than the source table.
    """
    write_runs(lines, archive, SCRATCH_COMPRESSION)


class StagedTextTables:
    """Text copies of warehouse tables, written lazily on first access."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse = warehouse
        self.folder = folder
        self._paths: dict[tuple[str, str], str] = {}

    def criteria_file(self, list_name: str) -> str:
        """Return the path of a curated criteria list. An unknown name produces an empty file."""
        return self._copy(
            ("list", list_name), write_lines, self.warehouse.criteria_list(list_name)
        )

    def archive(self) -> str:
        """Return the path of the staged archive, partitioned by run."""
        return self._copy(("events", "archive"), stage_runs, self.warehouse.archive)

    def incoming(self) -> str:
        """Return the path of the staged feed, partitioned by run with one line per delivery."""
        return self._copy(("events", "incoming"), stage_runs, self.warehouse.incoming)

    def empty_archive(self) -> str:
        """Return the path of an archive with no event lines."""
        return self._copy(
            ("events", "none"), stage_runs, self.warehouse.archive.filter("false")
        )

    def _copy(self, key: tuple[str, str], write_fn: Callable, lines: DataFrame) -> str:
        if key not in self._paths:
            self._paths[key] = f"{self.folder}/{key[0]}-{len(self._paths)}"
            write_fn(lines, self._paths[key])
        return self._paths[key]


@contextmanager
def stage_text_tables(
    spark: SparkSession, tables_dir: str
) -> Iterator[StagedTextTables]:
    """Yield staged text copies of the warehouse tables and delete them on exit."""
    with temporary_folder(spark) as folder:
        yield StagedTextTables(Warehouse(spark, tables_dir), folder)


def read_outputs(spark: SparkSession, output_paths: Mapping[str, str]) -> DataFrame:
    """Union the existing output folders into a DataFrame of ``side`` and ``raw_line``."""
    output_dfs = (
        read_lines(spark, folder).select(lit(side), "raw_line")
        for side, folder in output_paths.items()
        if files.exists(spark, folder)
    )
    return reduce(
        DataFrame.union,
        output_dfs,
        create_literal_df(spark, [], "side string, raw_line string"),
    )


def count_lines(spark: SparkSession, folder: str | None) -> int | None:
    """Count the lines in an output folder, or return None if it does not exist."""
    return (
        read_lines(spark, folder).count()
        if folder and files.exists(spark, folder)
        else None
    )
