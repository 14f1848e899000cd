"""Mask erased users' email addresses in retained lines.

Each line is split into its tab-separated fields. The JSON fields of a well-formed line are further
tokenized into string literals and the text between them. Tokenization is lossless, so anything
that is not masked is preserved exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, zeroifnull

from scrubline.functions import documents, fields
from scrubline.functions.json_limits import STRING_PATTERN
from scrubline.functions.sql import literal, alias_without_pushdown, struct
from scrubline.jobs.erasure import require_new_folders
from scrubline.layout import FieldType, field_positions
from scrubline.operators.addresses import find_addresses, may_contain_escaped_address
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.sources.scratch import scratch_scope, materialize

MASK = "[erased]"

_JSON_TOKENS = (
    f"""regexp_extract_all(field, {literal(f'{STRING_PATTERN}|[^"]++')}, 0)"""
)
# Sentinel token index for a field that is not tokenized.
_WHOLE_FIELD_INDEX = -1


def _texts(lines: DataFrame) -> DataFrame:
    """Extract each ``text`` that may contain an address, with ``place`` as ``<field>:<token>``."""
    whole_field = f"array({struct(number=str(_WHOLE_FIELD_INDEX), text='field')})"
    is_candidate = (
        f"""startswith(piece, '"') AND {may_contain_escaped_address("piece")}"""
    )
    decoded = f"IF({is_candidate}, string({documents.parse_document('piece')}), NULL)"
    json_strings = (
        f"transform({_JSON_TOKENS}, (piece, at) -> {struct(number='at', text=decoded)})"
    )
    tokens = f"""
        CASE
            WHEN NOT well_formed OR position IN {field_positions(FieldType.STRING)} THEN {whole_field}
            WHEN position IN {field_positions(FieldType.JSON)} THEN {json_strings}
        END"""
    exploded_fields = (
        f"posexplode({fields.split_line('raw_line')}) AS (position, field)"
    )
    return (
        lines.filter(may_contain_escaped_address("raw_line"))
        .selectExpr(
            "line_id",
            "raw_line",
            alias_without_pushdown(fields.is_well_formed("raw_line"), "well_formed"),
        )
        .selectExpr("line_id", "well_formed", exploded_fields)
        .filter(may_contain_escaped_address("field"))
        .selectExpr("line_id", "position", f"inline({tokens})")
        .filter("text IS NOT NULL")
        .selectExpr("line_id", "concat_ws(':', position, number) AS place", "text")
    )


def _masked_line_expr() -> str:
    """Build SQL that masks the ``raw_line`` tokens in ``places``, each enclosed by spaces."""

    def is_listed(*suffix_exprs: str) -> str:
        return f"contains(places, concat(' ', string(position), ':', {', '.join(suffix_exprs)}))"

    token_expr = f"""IF({is_listed("string(number)", "' '")}, '"{MASK}"', piece)"""
    field_expr = f"""
        CASE
            WHEN {is_listed(f"'{_WHOLE_FIELD_INDEX} '")} THEN '{MASK}'
            WHEN {is_listed("''")}
                THEN array_join(transform({_JSON_TOKENS}, (piece, number) -> {token_expr}), '')
            ELSE field
        END"""
    masked = (
        f"transform({fields.split_line('raw_line')}, (field, position) -> {field_expr})"
    )
    return f"IF(places IS NULL, raw_line, array_join({masked}, '\\t'))"


def mask_addresses(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Replace every text value that contains a criterion's email address with :data:`MASK`.

    In a well-formed line, the string fields and all JSON strings (including keys) are searched; in
    a malformed line, every field is. ``masked_texts`` counts the replacements. The search joins
    only narrow rows, and only lines with a match are rebuilt.
    """
    matches_by_line = find_addresses(_texts(lines), criteria).groupBy("line_id")
    leaks = matches_by_line.agg(collect_set("place").alias("found")).selectExpr(
        "line_id",
        "concat_ws(' ', '', found, '') AS places",
        "size(found) AS masked_texts",
    )
    masked = {
        "raw_line": expr(_masked_line_expr()),
        "masked_texts": zeroifnull("masked_texts"),
    }
    annotated = Lookup(leaks, ["line_id"]).annotate(lines, "leaks").withColumns(masked)
    return annotated.select(*lines.columns, "masked_texts")


def write_masked_retained(
    lines: DataFrame, criteria: DataFrame, folder: str
) -> DataFrame:
    """Write and return the lines that match no criterion, with email addresses masked."""
    spark = lines.sparkSession
    require_new_folders(spark, [folder])
    with scratch_scope(spark):
        retained = Matcher(criteria).flag(lines).filter("NOT matched").drop("matched")
        return materialize(mask_addresses(retained, criteria), folder)
