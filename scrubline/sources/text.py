"""Text I/O for event archives and criteria files: one ``raw_line`` per line, never re-serialized."""

from statistics import mode

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from scrubline.session import prepare_session, with_settings
from scrubline.sources import files
from scrubline.sources.literals import create_literal_df

RUN_FOLDER_KEY = "run"

NO_COMPRESSION = "none"
# Codec for text that only Spark reads back: several times smaller, and cheap to write and read.
SCRATCH_COMPRESSION = "lz4"
# Maps file extensions to Spark compression codec names.
CODECS = {
    "gz": "gzip",
    "bz2": "bzip2",
    "deflate": "deflate",
    "lz4": "lz4",
    "snappy": "snappy",
}

_LINES_PER_COMPRESSED_FILE = 100_000
_OPEN_FILES_PER_TASK = 100


def _create_reader(spark: SparkSession) -> DataFrameReader:
    # Spark skips marker files automatically, except those with "=" in their name.
    return prepare_session(spark).read.option("pathGlobFilter", "[!_]*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder recursively, into a ``raw_line`` column.

    Files may be compressed, have any extension, and use LF or CRLF line endings. Files whose
    names begin with an underscore or a dot are skipped.
    """
    return (
        _create_reader(spark)
        .option("recursiveFileLookup", "true")
        .text(path)
        .toDF("raw_line")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the path, size and modification time of each file :func:`read_lines` would read."""
    files_df = (
        _create_reader(spark)
        .option("recursiveFileLookup", "true")
        .format("binaryFile")
        .load(path)
    )
    return files_df.select("path", "length", "modificationTime")


def detect_compression(lines: DataFrame) -> str:
    """Return the most common compression codec among the input files of ``lines``."""
    codecs = [
        CODECS.get(path.rpartition(".")[2], NO_COMPRESSION)
        for path in lines.inputFiles()
    ]
    return mode(sorted(codecs) or [NO_COMPRESSION])


def text_writer_options(compression: str) -> dict[str, str]:
    """Return text writer options, capping lines per compressed file as each is read by one task."""
    limit = (
        {}
        if compression == NO_COMPRESSION
        else {"maxRecordsPerFile": str(_LINES_PER_COMPRESSED_FILE)}
    )
    return {"compression": compression, **limit}


def create_partitioned_writer(
    rows: DataFrame, key: str, compression: str = NO_COMPRESSION
) -> DataFrameWriter:
    """Create a text writer partitioned by ``key`` that uses concurrent output file writers.

    By default a task first sorts its rows by partition, which spills an extra copy of the text. This
    keeps a file open per partition instead; a task only sorts the rest if it hits the open file limit.
    """
    write_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK)}
    writer = with_settings(rows, write_conf).write
    return writer.options(**text_writer_options(compression)).partitionBy(key)


def write_lines(
    lines: DataFrame, folder: str, compression: str = NO_COMPRESSION
) -> None:
    """Write ``raw_line`` as text files directly inside a folder, which must not exist yet."""
    writer = lines.select("raw_line").write.options(**text_writer_options(compression))
    writer.mode("errorifexists").text(folder)


def list_runs(spark: SparkSession, archive: str) -> dict[str, str]:
    """Return the ``run=<run_id>`` folders of an archive, keyed by run ID."""
    return files.list_partition_folders(spark, archive, RUN_FOLDER_KEY)


def read_runs(
    spark: SparkSession, archive: str, folders: list[str] | None = None
) -> DataFrame:
    """Read ``run_id`` and ``raw_line`` from all run folders of an archive, or only ``folders``."""
    if folders is None:
        folders = list(list_runs(spark, archive).values())
    if not folders:
        return create_literal_df(spark, [], "run_id string, raw_line string")
    reader = _create_reader(spark).schema(f"raw_line string, {RUN_FOLDER_KEY} string")
    lines = reader.option("basePath", archive).text([*map(files.escape_glob, folders)])
    return lines.select(coalesce(RUN_FOLDER_KEY, lit("")).alias("run_id"), "raw_line")


def write_runs(
    lines: DataFrame, archive: str, compression: str = NO_COMPRESSION
) -> None:
    """Write ``raw_line`` as a new text archive with one ``run=<run_id>`` folder per run."""
    output_df = lines.select("raw_line", col("run_id").alias(RUN_FOLDER_KEY))
    create_partitioned_writer(output_df, RUN_FOLDER_KEY, compression).mode(
        "errorifexists"
    ).text(archive)
