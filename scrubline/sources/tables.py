"""Warehouse tables, stored in one folder as ``<name>.parquet`` (see the README for columns)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scrubline.session import prepare_session

SCHEMAS = {
    "archive_lines": "line_id bigint, run_id string, file_name string, raw_line string",
    "incoming_lines": "record_id bigint, run_id string, arrived_at timestamp, raw_line string",
    "criteria_files": "criterion_id bigint, list_name string, line_no int, raw_line string",
    "criteria_backlog": (
        "criterion_id bigint, request_id bigint, filed_at timestamp, raw_line string"
    ),
    "request_changes": (
        "change_id bigint, request_id bigint, changed_at timestamp, request_status string, "
        "subject struct<user_id: string, email: string, cookies: array<string>>"
    ),
    "job_configs": (
        "config_id bigint, removal_criteria string, input_directory string, "
        "matching_output_directory string, non_matching_output_directory string, "
        "maximum_matching_proportion string"
    ),
    "path_labels": (
        "label_id bigint, schema_vendor string, entity_name string, leaf_path string, "
        "is_personal boolean"
    ),
    "cookie_pairs": "pair_id bigint, cookie_a string, cookie_b string, same_person boolean",
}


class Warehouse:
    """Reads the tables in a warehouse folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = prepare_session(spark)
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read one of the tables declared in :data:`SCHEMAS`."""
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @property
    def archive(self) -> DataFrame:
        """The event archive, one row per line."""
        return self.table("archive_lines")

    @property
    def incoming(self) -> DataFrame:
        """The live feed, one row per record delivery."""
        return self.table("incoming_lines")

    @property
    def backlog(self) -> DataFrame:
        """All criterion lines filed for erasure requests."""
        return self.table("criteria_backlog")

    @property
    def request_changes(self) -> DataFrame:
        """The change log of erasure requests."""
        return self.table("request_changes")

    def criteria_list(self, list_name: str) -> DataFrame:
        """Return the lines of a manually maintained criteria file."""
        return self.table("criteria_files").filter(col("list_name") == list_name)
