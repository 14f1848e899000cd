"""Deduplicate repeated runs of lines, such as boilerplate, using column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scrubline.llm import spans
from scrubline.llm.columns import (
    bind_once,
    join_with_prefilter,
    alias_columns,
    hash_128,
    enrich_from_lookup,
)
from scrubline.llm.runtime import materialize_for_session, scratch_tables


def remove_repeated_lines(
    docs: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines covered by any window of lines that duplicates an earlier window.

    Texts are split on line feeds, and each sliding window of ``window`` lines is compared exactly.
    The first occurrence, ordered by id and then line number, is kept. All-blank windows are
    ignored. The text column is replaced with the remaining lines, ``n_lines`` is the original line
    count, and ``removed_lines`` lists the removed ranges as ``start`` and exclusive ``end``.

    All rows are returned. Texts shorter than a window are unchanged, including null (0 lines). A
    text with all lines removed becomes empty. Null ids sort last, and different texts with the same
    id are ordered by hash. Exact duplicate rows count as one occurrence, so they all get the same
    result. Existing columns with the output names are overwritten.
    """
    text = col(text_column)
    doc_keys = {"id": col(id_column), "text_hash": xxhash64(text)}
    windows = _hash_line_windows(
        docs.select(*alias_columns(doc_keys), split(text, "\n").alias("lines")), window
    )
    with scratch_tables(docs.sparkSession) as store:
        repeated_hashes = store(
            windows.groupBy("hash_high", "hash_low")
            .agg(F.min("place").alias("first"), count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )
        duplicates = join_with_prefilter(
            windows, repeated_hashes, ["hash_high", "hash_low"]
        ).filter("place > first")
        line_span = spans.span(col("line"), col("line") + window)
        removals = materialize_for_session(
            duplicates.select("place.*")
            .groupBy(*doc_keys)
            .agg(spans.merge_spans(collect_set(line_span)).alias("runs"))
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = bind_once(
            split(text, "\n"), lambda lines: _drop_line_ranges(lines, removal["runs"])
        )
        return {
            text_column: when(removal.isNull(), text).otherwise(cleaned_text),
            "n_lines": coalesce(array_size(split(text, "\n")), lit(0)).cast("long"),
            "removed_lines": spans.or_empty(removal["runs"]),
        }

    return enrich_from_lookup(
        docs, doc_keys, removals, build_output_columns, for_few=True
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the hash of each non-blank window and ``place``, its sort key within the corpus."""

    def hash_window(lines: Column) -> Column:
        has_text = exists(lines, lambda line: btrim(line, lit(" \t\r\f\v")) != "")
        return struct(*alias_columns(hash_128(lines)), has_text.alias("has_text"))

    hashed_windows = transform(
        sequence(lit(0), size("lines") - window),
        lambda start: bind_once(
            array(*(get("lines", start + n) for n in range(window))), hash_window
        ),
    )
    exploded = posexplode(when(size("lines") >= window, hashed_windows)).alias(
        "line", "window"
    )
    sort_key = struct(isnull("id").alias("unnamed"), "id", "text_hash", "line")
    return (
        docs.select("id", "text_hash", exploded)
        .filter("window.has_text")
        .select("window.hash_high", "window.hash_low", sort_key.alias("place"))
    )


def _drop_line_ranges(lines: Column, ranges: Column) -> Column:
    kept_slices = transform(
        spans.find_gaps(ranges, size(lines)),
        lambda gap: spans.slice_by_span(lines, gap),
    )
    return array_join(flatten(kept_slices), "\n")
