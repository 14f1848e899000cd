"""Erasure from a text archive with concurrent loaders and readers.

Files are immutable. Each load is committed under ``edition=0`` with an atomic rename. An erasure
writes new versions of the affected run folders and commits them as the next edition with a single
rename. Readers use the latest edition of each run folder, so they never see a partial erasure. The
erasure is completed by deleting the superseded folders once their readers have finished.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, count, count_if, lit, when

from scrubline.operators.guard import check_guard
from scrubline.operators.matching import Matcher
from scrubline.sources import files
from scrubline.sources.literals import create_literal_df
from scrubline.sources.scratch import scratch_scope
from scrubline.sources.text import (
    NO_COMPRESSION,
    detect_compression,
    create_partitioned_writer,
    list_runs,
    text_writer_options,
)

_REPLACED_MANIFEST = "_replaced.json"
_SCHEMA = "raw_line string, edition int, load_name string, run string"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the archive, mapping each (load name, run ID) pair to its folder."""

    edition: int
    folders: dict[tuple[str, str], str]

    def since(self, earlier: Self) -> Self:
        """Return a snapshot containing only the folders loaded after ``earlier``."""
        added = {
            run: path
            for run, path in self.folders.items()
            if run not in earlier.folders
        }
        return replace(self, folders=added)


class LiveArchive:
    """An archive that supports concurrent loaders and readers, and one erasure at a time.

    Requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._written: list[files.ManagedFolder] = []

    def load(
        self, lines: DataFrame, load_name: str, compression: str = NO_COMPRESSION
    ) -> None:
        """Add the ``raw_line`` values of any number of runs under a new ``load_name``."""
        folder = f"{self._path}/edition=0/load_name={quote(load_name, safe='')}"
        with self._appearing(folder) as staging_path:
            run_lines = lines.selectExpr("raw_line", "run_id AS run")
            create_partitioned_writer(run_lines, "run", compression).mode(
                "append"
            ).text(staging_path)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from later loads and erasures."""
        editions = self._editions()
        folders = {}
        for path in editions.values():
            for run in (
                files.read_json_file(self._spark, f"{path}/{_REPLACED_MANIFEST}") or ()
            ):
                folders.pop(tuple(run), None)
            folders.update(self._run_folders(path))
        return Snapshot(max(editions, default=0), folders)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return ``load_name``, ``run_id`` and ``raw_line`` for all lines in a snapshot."""
        return self._lines(snapshot.folders.values())

    def erase(
        self, snapshot: Snapshot, matcher: Matcher, max_proportion: float
    ) -> None:
        """Publish the next edition, with matching lines removed from the snapshot's folders.

        Data loaded after the snapshot is unaffected; use :meth:`Snapshot.since` to catch up. If
        another erasure was published after the snapshot, this one fails instead of undoing it. The
        new folders use the most common compression codec among the snapshot's files.
        """
        with scratch_scope(self._spark):
            lines = self.read(snapshot)
            flagged = matcher.flag(lines)
            run_key = array("load_name", "run_id")
            total, matching, affected = flagged.agg(
                count("*"),
                count_if("matched"),
                collect_set(when(col("matched"), run_key)),
            ).first()
            check_guard(matching, total, max_proportion)
            if affected:
                retained = flagged.filter(run_key.isin([*map(lit, affected)])).filter(
                    "NOT matched"
                )
                writer = retained.selectExpr(
                    "raw_line", "load_name", "run_id AS run"
                ).write
                writer = writer.options(
                    **text_writer_options(detect_compression(lines))
                )
                with self._appearing(
                    f"{self._path}/edition={snapshot.edition + 1}"
                ) as staging_path:
                    writer.mode("append").partitionBy("load_name", "run").text(
                        staging_path
                    )
                    files.write_note(
                        self._spark, f"{staging_path}/{_REPLACED_MANIFEST}", affected
                    )

    def retire(self) -> list[str]:
        """Delete the superseded folders written by this instance and return the remaining ones.

        Call this only once no reader is using an older snapshot. The library never deletes data
        written by an earlier run or another writer, so the erasure is not complete until the caller
        also deletes the returned folders.
        """
        return [
            path
            for path in self.superseded()
            if not any(folder.remove_part(path) for folder in self._written)
        ]

    def superseded(self) -> list[str]:
        """Return the folders used only by older snapshots. They still contain erased lines."""
        editions = self._editions().values()
        all_folders = {
            path for edition in editions for path in self._run_folders(edition).values()
        }
        return sorted(all_folders.difference(self.snapshot().folders.values()))

    def stored_lines(self) -> DataFrame:
        """Like :meth:`read`, but return all lines on disk, including superseded ones."""
        return self._lines([*self.snapshot().folders.values(), *self.superseded()])

    def _lines(self, folders: Collection[str]) -> DataFrame:
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self._path)
        paths = [*map(files.escape_glob, folders)]
        lines = (
            reader.text(paths) if paths else create_literal_df(self._spark, [], _SCHEMA)
        )
        return lines.selectExpr("load_name", "coalesce(run, '') AS run_id", "raw_line")

    @contextmanager
    def _appearing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging folder and rename it to ``path`` if the block succeeds."""
        staging_folder = files.ManagedFolder(self._spark, self._path, "_unfinished")
        try:
            yield staging_folder.path
            staging_folder.rename(path)
        except BaseException:
            staging_folder.remove()
            raise
        self._written.append(staging_folder)

    def _editions(self) -> dict[int, str]:
        paths = files.list_partition_folders(self._spark, self._path, "edition")
        return {int(edition): paths[edition] for edition in sorted(paths, key=int)}

    def _run_folders(self, edition_path: str) -> dict[tuple[str, str], str]:
        load_paths = files.list_partition_folders(
            self._spark, edition_path, "load_name"
        )
        return {
            (load_name, run_id): path
            for load_name, load_path in load_paths.items()
            for run_id, path in list_runs(self._spark, load_path).items()
        }
