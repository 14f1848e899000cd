"""Model scoring queries. Both models hold out every fourth label for evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from scrubline.models.cookie_links import score_pairs
from scrubline.models.personal_paths import score_paths
from scrubline.sources.tables import Warehouse


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % 4 == 0


def personal_path_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each payload path in the archive by how likely it is to contain personal data."""
    warehouse = Warehouse(spark, tables_dir)
    return score_paths(
        warehouse.archive, warehouse.table("path_labels"), _is_held_out("label_id")
    )


def cookie_link_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each cookie pair by how likely both cookies are to belong to the same person."""
    warehouse = Warehouse(spark, tables_dir)
    return score_pairs(
        warehouse.archive, warehouse.table("cookie_pairs"), _is_held_out("pair_id")
    )
