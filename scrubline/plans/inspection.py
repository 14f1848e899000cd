"""Profile an archive's runs, malformed lines, fields, entities and payload paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, expr

from scrubline.functions import documents, fields, schema_keys
from scrubline.functions.sql import let, struct
from scrubline.functions.text import digest
from scrubline.layout import COMPARABLE_TYPES, FIELDS, FieldType, field_positions
from scrubline.operators.events import entity_rows, json_field_rows, well_formed_events
from scrubline.session import prepare_session
from scrubline.sources.literals import create_literal_df


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Compute total, blank and distinct line counts and UTF-8 byte sizes per ``run_id``."""
    line_stats = lines.selectExpr(
        "run_id",
        "octet_length(raw_line) AS bytes",
        f"{digest('raw_line')} AS line_digest",
    )
    return line_stats.groupBy("run_id").agg(
        count("*").alias("line_count"),
        count_if(col("bytes") == 0).alias("blank_lines"),
        countDistinct("line_digest").alias("distinct_lines"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").cast("bigint").alias("longest_bytes"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line's field count and field types.

    Lines with the expected field count also report how many fields are invalid and which is first.
    """
    invalid_scalars = fields.invalid_scalar_positions()
    invalid_json = fields.invalid_positions(FieldType.JSON)
    validation = struct(
        field_count="size(fields)",
        misfits=f"IF(size(fields) = {len(FIELDS)}, concat({invalid_scalars}, {invalid_json}), NULL)",
    )
    prepare_session(lines.sparkSession)
    return lines.selectExpr(
        "line_id",
        f"inline(array({let('fields', fields.split_line('raw_line'), validation)}))",
    ).selectExpr(
        "line_id",
        "field_count",
        "array_size(misfits) AS bad_fields",
        f"{fields.field_name_at('array_min(misfits)')} AS first_bad_field",
        "array_size(misfits) <=> 0 AS well_formed",
    )


def list_entities(lines: DataFrame) -> DataFrame:
    """Return one row per entity, with its schema key components and payload as a JSON string."""
    return (
        entity_rows(lines, "line_id")
        .filter(
            f"schema_key IS NOT NULL OR {documents.object_members('entity')} IS NOT NULL"
        )
        .selectExpr("*", f"{documents.object_members('entity', '$.data')} AS members")
        .selectExpr(
            "line_id",
            "field_name",
            "entity_index",
            *schema_keys.parts("schema_key"),
            "array_size(map_keys(members)) AS member_count",
            "to_json(members) AS payload",
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute the non-empty count, cardinality and mode of each field plain criteria can match."""
    comparable_fields = [field for field in FIELDS if field.type in COMPARABLE_TYPES]
    type_cases = " ".join(
        f"WHEN place IN {field_positions(field_type)} THEN {fields.canonical_text(field_type, 'text')}"
        for field_type in COMPARABLE_TYPES
    )
    canonical_values = f"transform(fields, (text, place) -> CASE WHEN text = '' THEN NULL {type_cases} END)"
    value_counts = (
        well_formed_events(lines, texts=canonical_values)
        .selectExpr("posexplode(texts) AS (field_position, text)")
        .filter("text IS NOT NULL")
        .groupBy("field_position", "text")
        .count()
    )
    profiles = value_counts.groupBy("field_position").agg(
        F.sum("count").alias("filled_lines"),
        count("*").alias("distinct_values"),
        expr("min(struct(-count, text)).text AS top_value"),
        F.max("count").alias("top_lines"),
    )
    layout = create_literal_df(
        lines.sparkSession,
        [(field.name, field.position) for field in comparable_fields],
        "field_name string, field_position int",
    )
    all_profiles = layout.join(profiles, "field_position", "left")
    return all_profiles.select("field_name", *profiles.columns).fillna(0)


def catalog_paths(lines: DataFrame) -> DataFrame:
    """Count leaves, strings and lines per JSON field, vendor, entity name and leaf path.

    Lines are counted by deduplicating the paths within each row, which avoids shuffling line IDs.
    """
    leaf_struct = struct(
        place="concat(substring_index(substr(key, 6), '/', 2), '/', leaf.leaf_path)",
        text="leaf.leaf_text",
        is_leaf="true",
    )
    entity_leaves = let(
        "key",
        schema_keys.declared_schema("entity"),
        f"""IF({schema_keys.valid_key_or_null("key")} IS NULL, NULL,
            transform({documents.extract_leaves("entity")}, leaf -> {leaf_struct}))""",
    )
    line_marker = struct(place="place", text="CAST(NULL AS STRING)", is_leaf="false")
    path_entries = let(
        "leaves",
        f"flatten(transform(entities, entity -> coalesce({entity_leaves}, array())))",
        f"concat(leaves, transform(array_distinct(leaves.place), place -> {line_marker}))",
    )
    value_counts = (
        json_field_rows(lines)
        .selectExpr("field_name", f"inline({path_entries})")
        .groupBy("field_name", "place", "text")
        .agg(
            count_if("is_leaf").alias("leaves"), expr("count_if(NOT is_leaf) AS visits")
        )
    )
    path_stats = value_counts.groupBy("field_name", "place").agg(
        F.sum("leaves").alias("leaf_count"),
        expr("sum(IF(text IS NULL, 0, leaves)) AS string_leaves"),
        count("text").alias("distinct_strings"),
        F.sum("visits").alias("line_count"),
    )
    parts = enumerate(("schema_vendor", "entity_name", "leaf_path"))
    return path_stats.selectExpr(
        "field_name",
        *(f"split(place, '/', 3)[{index}] AS {name}" for index, name in parts),
        *path_stats.columns[2:],
    )
