"""Exact substring deduplication across documents, using suffix arrays.

A single suffix array would be several times the size of the corpus and could not be built per
partition. The corpus is therefore first reduced to :mod:`fragments <scrubline.llm.fragments>`,
which are partitioned into blocks by topic. An enhanced suffix array is then built for each block
to find its maximal repeats.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from scrubline.llm import spans
from scrubline.llm.columns import (
    bind_once,
    alias_columns,
    text_or_empty,
    enrich_from_lookup,
)
from scrubline.llm.fragments import (
    SEGMENT_SCHEMA,
    find_shared_fragments,
    slice_segments,
)
from scrubline.llm.kernels import arrays
from scrubline.llm.kernels.suffix_array import build_repeat_tree
from scrubline.llm.runtime import (
    StoreFn,
    materialize_for_session,
    prepare_workers,
    scratch_tables,
    get_shuffle_partitions,
)

BLOCK_BYTES = 512 * 1024

_OCCURRENCES_PER_BATCH = 250_000
# Per-fragment overhead in bytes, which limits how many short fragments end up in one block.
_FRAGMENT_WEIGHT = 200


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``docs`` with their ``removed`` UTF-8 byte spans and ``remaining`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs in a
    document with a smaller id. Matching uses the original input, and repeats within one document
    are kept. Spans are maximal, have a ``start`` and an exclusive ``end``, and may split a
    multi-byte character. Ids must be integers.

    A topic too large for one block is split across several. Each block removes the duplicates it
    finds locally, and the small remainder is searched again until no topic is too large, so the
    result does not depend on ``block_bytes``.

    Every input row is returned. Null text is treated as empty. Rows with a null id are excluded
    from matching, and rows that share an id are not deduplicated against each other. Existing
    columns with the output names are replaced.
    """
    key_columns = _document_key_columns(id_column, text_column)
    segments = _texts_as_fragments(docs, key_columns, text_column, min_length)
    with scratch_tables(prepare_workers(docs.sparkSession)) as store:
        fragments, removals = store(_initial_fragments(segments, min_length)), []
        for iteration in count():
            blocks, has_split_topics = _assign_blocks(
                fragments, block_bytes, iteration, store
            )
            block_results = store(
                blocks.groupBy("block").applyInArrow(
                    lambda block: _deduplicate_block(block, min_length),
                    f"{SEGMENT_SCHEMA}, end long",
                )
            )
            removals.append(block_results.filter("end IS NOT NULL"))
            if not has_split_topics:
                break
            # Segments next to a frequent passage still share its anchors, so match on full windows.
            unresolved = block_results.filter("end IS NULL").drop("end")
            fragments = store(
                find_shared_fragments(unresolved, min_length, min_length, ["id"])
            )
        merged_spans = spans.merge_spans(
            collect_list(spans.span(col("start"), col("end")))
        )
        spans_by_doc = (
            reduce(DataFrame.union, removals)
            .groupBy(*key_columns)
            .agg(merged_spans.alias("runs"))
        )
        spans_by_doc = materialize_for_session(spans_by_doc)

    def build_output_columns(removal: Column) -> dict[str, Column]:
        removed = spans.or_empty(removal["runs"])
        text = text_or_empty(text_column).cast("binary")
        return {
            "removed": removed,
            "remaining": bind_once(text, lambda t: _remove_spans(t, removed)),
        }

    return enrich_from_lookup(docs, key_columns, spans_by_doc, build_output_columns)


def maximal_repeats(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``bytes`` and ``occurrences`` of repeats in :func:`remove_repeated_substrings`.

    A repeat is a substring of at least ``min_length`` bytes that occurs in two or more documents
    and cannot be extended at all of its occurrences within their fragments. Each occurrence has an
    ``id`` and a ``start``. A passage that spans fragments is returned in overlapping parts. When a
    topic is split across blocks, each block emits separate rows for its own occurrences, which
    keeps the row size bounded.

    Rows with a null text or id are ignored, and exact duplicate rows count once.
    """

    def find_block_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeat_groups(pa.Table.from_batches(list(batches)), min_length)

    segments = _texts_as_fragments(
        docs, _document_key_columns(id_column, text_column), text_column, min_length
    )
    with scratch_tables(prepare_workers(docs.sparkSession)) as store:
        fragments = store(_initial_fragments(segments, min_length))
        blocks, _ = _assign_blocks(fragments, block_bytes, 0, store)
        schema = "bytes binary, occurrences array<struct<id: long, start: long>>"
        return materialize_for_session(
            blocks.groupBy("block").applyInArrow(find_block_repeats, schema)
        )


def _document_key_columns(id_column: str, text_column: str) -> dict[str, Column]:
    return {"id": col(id_column).cast("long"), "text_hash": xxhash64(text_column)}


def _initial_fragments(texts: DataFrame, min_length: int) -> DataFrame:
    # Short enough for many windows to share an anchor, and long enough to make chance matches rare.
    anchor_length = ceil(0.64 * min_length)
    return find_shared_fragments(texts, min_length, anchor_length, ["id", "text_hash"])


def _texts_as_fragments(
    docs: DataFrame, key_columns: dict[str, Column], text_column: str, min_length: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be positive")
    segment_columns = {
        "start": lit(0).cast("long"),
        "bytes": col(text_column).cast("binary"),
    }
    segments = docs.select(*alias_columns(key_columns | segment_columns))
    return segments.filter(col("id").isNotNull() & (length("bytes") >= min_length))


def _assign_blocks(
    fragments: DataFrame, block_bytes: int, seed: int, store: StoreFn
) -> tuple[DataFrame, bool]:
    """Return ``fragments`` with ``block`` and ``is_spread``, and whether any topic was split.

    Oversized topics are salted across blocks and flagged with ``is_spread``. The earliest fragment
    of such a topic is replicated to each of its blocks, which resolves most of the other fragments.
    """
    position = struct("id", "text_hash", "start")
    size = F.sum(length("bytes") + _FRAGMENT_WEIGHT)
    row_count = F.count("*")
    # Each part needs several fragments, or no two fragments of a split topic would be compared.
    num_parts = least(F.ceil(size / block_bytes), F.ceil(row_count / 8))
    topic_aggs = {"size": size, "parts": num_parts, "earliest": F.min(position)}
    topics = store(fragments.groupBy("topic").agg(*alias_columns(topic_aggs)))
    unsplit_size, max_parts = topics.selectExpr(
        "coalesce(sum(size) FILTER (WHERE parts = 1), 0)", "coalesce(max(parts), 0)"
    ).first()
    num_blocks = max(
        get_shuffle_partitions(fragments.sparkSession), ceil(unsplit_size / block_bytes)
    )

    hashed_part = array(pmod(xxhash64(lit(seed), position), "parts"))
    all_parts = sequence(lit(0), col("parts") - 1)
    target_parts = when(position == col("earliest"), all_parts).otherwise(hashed_part)
    is_spread = col("part").isNotNull()
    shared_block = pmod(xxhash64("topic"), lit(num_blocks))
    block = when(is_spread, xxhash64("topic", "part")).otherwise(shared_block)
    assigned = (
        fragments.join(store(topics.filter("parts > 1")), "topic", "left")
        .withColumn("part", explode(target_parts))
        .select(*fragments.columns, block.alias("block"), is_spread.alias("is_spread"))
    )
    return assigned.drop("topic"), max_parts > 1


def _deduplicate_block(block: pa.Table, min_length: int) -> pa.Table:
    """Return a block's removed spans (``end`` set) and unresolved segments (``bytes`` set)."""
    data, offsets = arrays.text_bytes(block["bytes"])
    tree = build_repeat_tree(data, offsets, block["id"].to_numpy(), min_length)
    repeat_ends = np.zeros(len(data), np.int64)
    repeat_ends[tree.suffixes] = tree.suffixes + tree.repeated_lengths()
    window_ends = np.arange(len(data)) + min_length
    rows = arrays.parent_indices(offsets)
    is_repeated = window_ends <= np.maximum.accumulate(repeat_ends)
    is_unresolved = ~is_repeated & (window_ends <= offsets[1:][rows])
    is_unresolved &= block["is_spread"].to_numpy()[rows]

    def extract_segments(mask: np.ndarray) -> tuple[pa.Table, np.ndarray]:
        runs = arrays.run_offsets(np.where(mask, rows, -1))
        starts = runs[:-1][mask[runs[:-1]]]
        counts = np.diff(runs)[mask[runs[:-1]]]
        lengths = counts + min_length - 1
        return (
            slice_segments(
                block, rows[starts], starts - offsets[rows[starts]], lengths
            ),
            lengths,
        )

    (unresolved, _), (removed, lengths) = extract_segments(
        is_unresolved
    ), extract_segments(is_repeated)
    removed = removed.append_column("end", [removed["start"].to_numpy() + lengths])
    return pa.concat_tables(
        [unresolved, removed.drop_columns("bytes")], promote_options="default"
    )


def _find_repeat_groups(block: pa.Table, min_length: int) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.text_bytes(block["bytes"])
    tree = build_repeat_tree(data, offsets, block["id"].to_numpy(), min_length)
    offset_shifts = np.repeat(
        block["start"].to_numpy() - offsets[:-1], np.diff(offsets)
    )
    starts = tree.suffixes + offset_shifts[tree.suffixes]
    begin = tree.begin[tree.is_maximal]
    lengths = tree.length[tree.is_maximal]
    counts = tree.end[tree.is_maximal] - begin
    for batch in arrays.slice_by_weight(counts + lengths, _OCCURRENCES_PER_BATCH):
        suffix_indices = arrays.concat_ranges(begin[batch], counts[batch])
        occurrence_fields = [tree.documents[suffix_indices], starts[suffix_indices]]
        occurrences = pa.StructArray.from_arrays(occurrence_fields, ["id", "start"])
        repeat_bytes = data[
            arrays.concat_ranges(tree.suffixes[begin[batch]], lengths[batch])
        ]
        yield pa.record_batch(
            {
                "bytes": arrays.to_binary_array(
                    repeat_bytes, arrays.lengths_to_offsets(lengths[batch])
                ),
                "occurrences": arrays.to_list_array(
                    occurrences, arrays.lengths_to_offsets(counts[batch])
                ),
            }
        )


def _remove_spans(text: Column, removed_spans: Column) -> Column:
    """Remove byte spans from ``text``. ``array_join`` needs strings; the casts preserve bytes."""
    remaining_parts = transform(
        spans.find_gaps(removed_spans, length(text)),
        lambda gap: substring(text, gap["start"] + 1, spans.span_length(gap)).cast(
            "string"
        ),
    )
    return array_join(remaining_parts, "").cast("binary")
