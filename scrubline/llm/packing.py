"""Pack tokenized documents into fixed-capacity training sequences."""

from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from scrubline.llm.columns import unique_column_name, enrich_from_lookup
from scrubline.llm.kernels import arrays
from scrubline.llm.kernels.best_fit import BestFitPacker
from scrubline.llm.kernels.word_tokenizer import get_word_tokenizer
from scrubline.llm.runtime import materialize_for_session, prepare_workers

_CHUNK_BYTES = 2 * 1024 * 1024
_SEQUENCES_PER_GROUP = 2**24


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces.

    Each piece has ``capacity`` tokens, except that a document's last piece may be shorter. Output
    columns are ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    its ``length``, and its token ``ids`` as little-endian uint32 values. ``tokenizer_file`` is read
    on the driver and broadcast to the workers.

    Null or empty text yields only ``eos_token_id``. Each row is a separate document, even if its id
    is null or duplicated. Invalid UTF-8 is replaced with U+FFFD. Other columns are dropped.
    """
    spark = prepare_workers(docs.sparkSession)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _CHUNK_BYTES):
                ids, offsets = get_word_tokenizer(tokenizer_bc.value).encode(
                    batch["text"][chunk]
                )
                ids = np.insert(ids, offsets[1:], eos_token_id)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_idx = arrays.concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[doc_idx] - piece_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": arrays.to_binary_array(
                            ids, arrays.lengths_to_offsets(lengths)
                        ),
                    }
                )

    texts = docs.select(id_column, make_valid_utf8(text_column)).toDF("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, max_open_bins: int = 1024, lane_size: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` using best-fit bin packing.

    Pieces are hashed into groups of about ``lane_size``, regardless of their source document. Each
    group is packed online, in shuffled order, with at most ``max_open_bins`` sequences open. The
    packer receives only a piece's ``length``, which must be between 1 and ``capacity``.

    Offsets are contiguous from 0, and sequence ids are unique but not consecutive. Duplicate rows
    are all packed. Pieces with a null length are left unassigned. Existing ``sequence_id`` and
    ``offset`` columns are replaced, all others pass through, and empty input gives empty output.
    """
    if max_open_bins < 1 or not 0 < lane_size < _SEQUENCES_PER_GROUP // 2:
        raise ValueError(
            "open_bins must be positive, and lane_size between 1 and eight million"
        )
    prepare_workers(pieces.sparkSession)
    row_id_column = unique_column_name(pieces, "number")
    # Materialize so that the generated row ids stay stable across task retries.
    pieces = materialize_for_session(
        pieces.withColumn(row_id_column, monotonically_increasing_id())
    )
    num_groups = max(1, ceil(pieces.count() / lane_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("turn", "ascending"), ("number", "ascending")])
        packer = BestFitPacker(capacity, max_open_bins)
        bins, offsets = np.array(
            [packer.place(size) for size in group["length"].to_pylist()]
        ).T
        sequence_ids = group["lane"].to_numpy() * _SEQUENCES_PER_GROUP + bins
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        pieces.filter(col("length").isNotNull())
        .select(
            col(row_id_column).alias("number"),
            "length",
            xxhash64(row_id_column).alias("turn"),
        )
        .withColumn("lane", pmod("turn", lit(num_groups)))
        .groupBy("lane")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    return enrich_from_lookup(
        pieces,
        {"number": col(row_id_column)},
        assignments,
        lambda assignment: {
            name: assignment[name] for name in ("sequence_id", "offset")
        },
    ).drop(row_id_column)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
        )
    )
