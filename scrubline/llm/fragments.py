"""Reduce a corpus to candidate duplicate fragments, keyed so that duplicates are grouped together.

Texts are hash-partitioned into shards. Each shard sends its distinct anchors, eight bytes each, to
their hash buckets, which reply with the anchors that occur in multiple documents. Each shared
anchor gets a grouping key, ``topic``: the smallest label among the text sections containing it. A
fragment is a maximal run of windows whose anchors have the same topic. All occurrences of a window
therefore have the same topic, and a long passage is shuffled whole rather than once per window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64, zeroifnull

from scrubline.llm.kernels import arrays
from scrubline.llm.kernels.anchors import AnchorRuns, find_anchor_runs
from scrubline.llm.runtime import get_shuffle_partitions

# A document segment: the document id, a hash of the full text, and the bytes at offset ``start``.
SEGMENT_SCHEMA = "id long, text_hash long, start long, bytes binary"
SECTION_BYTES = 16 * 1024

_SHARD_BYTES = 4 * 1024 * 1024
_ANCHORS_PER_BUCKET = 750_000
_MESSAGE_SCHEMA = "shard long, bucket long, entries binary"
_LOW_32_BITS_MASK = 2**32 - 1


def find_shared_fragments(
    segments_df: DataFrame,
    window: int,
    anchor_length: int,
    shard_columns: Sequence[str],
) -> DataFrame:
    """Return fragments covering all windows found in multiple documents, each with a ``topic``.

    Each segment must contain a full window, and each window is in at most one fragment. Segments
    are sharded by ``shard_columns``; different shards are treated as different documents.
    """
    total_bytes = segments_df.agg(zeroifnull(F.sum(length("bytes")))).first()[0]
    estimated_anchors = 2 * total_bytes / (window - anchor_length + 2)
    num_partitions = get_shuffle_partitions(segments_df.sparkSession)
    num_shards = max(
        num_partitions,
        ceil(total_bytes / _SHARD_BYTES),
        ceil(estimated_anchors / _ANCHORS_PER_BUCKET),
    )
    exchange = _AnchorExchange(
        window,
        anchor_length,
        max(num_partitions, ceil(estimated_anchors / _ANCHORS_PER_BUCKET)),
    )

    def shard_segments() -> DataFrame:
        """Shard and deduplicate the segments. Both call sites reuse the same shuffle."""
        sharded_df = segments_df.withColumn(
            "shard", pmod(xxhash64(*shard_columns), lit(num_shards))
        )
        return sharded_df.repartition("shard").distinct()

    reports_df = (
        shard_segments()
        .groupBy("shard")
        .applyInArrow(lambda shard: exchange.report(shard), _MESSAGE_SCHEMA)
    )
    replies_df = reports_df.groupBy("bucket").applyInArrow(
        lambda reports: exchange.answer(reports), _MESSAGE_SCHEMA
    )
    cogrouped = shard_segments().groupBy("shard").cogroup(replies_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, replies: exchange.cut(shard, replies),
        f"{SEGMENT_SCHEMA}, topic long",
    )


@dataclass(frozen=True)
class _AnchorExchange:
    """The three-stage exchange between shards and buckets that finds shared anchors.

    An anchor's key is its bucket plus 32 hash bits; a collision only produces an extra fragment.
    An entry packs those 32 bits, a 31-bit label and a flag for occurring in multiple documents.
    """

    window: int
    anchor_length: int
    buckets: int

    def report(self, shard: pa.Table) -> pa.Table:
        """Pre-aggregate a shard to one entry per distinct anchor, so hot keys cause no skew."""
        runs, keys = self._keyed_runs(shard)
        ids = shard["id"].to_numpy()[runs.row]
        sections = (shard["start"].to_numpy()[runs.row] + runs.start) // SECTION_BYTES
        labels = (
            arrays.mix64(
                ids.view(np.uint64) * arrays.GOLDEN_RATIO_64 + sections.view(np.uint64)
            )
            >> 33
        )

        order = np.argsort(keys)
        keys = keys[order]
        ids = ids[order]
        labels = labels[order]
        key_starts = arrays.run_offsets(keys)[:-1]
        is_shared = np.minimum.reduceat(ids, key_starts) < np.maximum.reduceat(
            ids, key_starts
        )
        entries = (
            keys[key_starts] << 32
            | np.minimum.reduceat(labels, key_starts) << 1
            | is_shared
        )
        buckets = (keys[key_starts] >> 32).view(np.int64)
        return _pack_messages(
            np.full(len(entries), shard["shard"][0].as_py()), buckets, entries
        )

    def answer(self, reports: pa.Table) -> pa.Table:
        """Return the minimum entry for each anchor in a bucket found in multiple documents."""
        entries, shards = _unpack_messages(reports, "shard")
        order = np.argsort(entries)
        sorted_entries = entries[order]
        offsets = arrays.run_offsets(sorted_entries >> 32)
        min_entries = sorted_entries[offsets[:-1]] | (np.diff(offsets) > 1)
        replies = np.empty_like(entries)
        replies[order] = np.repeat(min_entries, np.diff(offsets))
        shared_indices = np.flatnonzero(replies & 1)
        bucket = reports["bucket"][0].as_py()
        return _pack_messages(
            shards[shared_indices],
            np.full(len(shared_indices), bucket),
            replies[shared_indices],
        )

    def cut(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Extract the fragments of a shard that have shared anchors."""
        runs, keys = self._keyed_runs(shard)
        topics = _lookup_topics(keys, replies)
        offsets = arrays.run_offsets(runs.row << 32 | topics + 1)
        is_shared = topics[offsets[:-1]] >= 0
        first_run = offsets[:-1][is_shared]
        last_run = offsets[1:][is_shared] - 1

        # Only repetitive text keeps the same topic for longer than a section.
        max_windows = 2 * SECTION_BYTES
        chunk_counts = -(-(runs.stop[last_run] - runs.start[first_run]) // max_windows)
        first_run = np.repeat(first_run, chunk_counts)
        last_run = np.repeat(last_run, chunk_counts)
        starts = runs.start[first_run] + max_windows * arrays.concat_ranges(
            0, chunk_counts
        )
        row_indices = runs.row[first_run]
        lengths = (
            np.minimum(runs.stop[last_run] - starts, max_windows) + self.window - 1
        )
        return slice_segments(shard, row_indices, starts, lengths).append_column(
            "topic", [topics[first_run]]
        )

    def _keyed_runs(self, shard: pa.Table) -> tuple[AnchorRuns, np.ndarray]:
        runs = find_anchor_runs(
            arrays.to_single_array(shard["bytes"]), self.window, self.anchor_length
        )
        buckets = (runs.anchor >> 32) * self.buckets >> 32
        return runs, buckets << 32 | runs.anchor & _LOW_32_BITS_MASK


def slice_segments(
    segments: pa.Table, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Extract byte ranges from the selected rows as new segments of the same documents."""
    data, offsets = arrays.text_bytes(segments["bytes"])
    spans = zip((offsets[row_indices] + starts).tolist(), lengths.tolist())
    return pa.table(
        {
            "id": segments["id"].to_numpy()[row_indices],
            "text_hash": segments["text_hash"].to_numpy()[row_indices],
            "start": segments["start"].to_numpy()[row_indices] + starts,
            "bytes": pa.array(
                [data[start : start + size].tobytes() for start, size in spans],
                pa.binary(),
            ),
        }
    )


def _pack_messages(
    shards: np.ndarray, buckets: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same shard and bucket into one row."""
    offsets = arrays.run_offsets(shards << 32 | buckets)
    packed = arrays.to_binary_array(entries, offsets)
    return pa.table(
        {
            "shard": shards[offsets[:-1]],
            "bucket": buckets[offsets[:-1]],
            "entries": packed,
        }
    )


def _unpack_messages(messages: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked entries and, for each entry, its message's value in ``column``."""
    data, offsets = arrays.text_bytes(messages["entries"])
    return data.view(np.uint64), np.repeat(
        messages[column].to_numpy(), np.diff(offsets) // 8
    )


def _lookup_topics(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the topic of each key, or -1 if its anchor occurs in only one document."""
    entries, buckets = _unpack_messages(replies, "bucket")
    shared_keys = pa.array(buckets.view(np.uint64) << 32 | entries >> 32)
    labels = pa.array(((entries & _LOW_32_BITS_MASK) >> 1).view(np.int64))
    return labels.take(pc.index_in(keys, shared_keys)).fill_null(-1).to_numpy()
