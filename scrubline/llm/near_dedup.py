"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

A bucket's candidate pairs are never enumerated. Identical shingle sets are deduplicated first.
Members of each :mod:`pool <scrubline.llm.pools>` of buckets are then compared on their full sets
in tiles of bounded size, and each tile emits only a spanning forest of its edges. In large pools,
members that provably have no further edges are pruned before cross-block comparison.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scrubline.llm.columns import (
    unique_column_name,
    join_with_prefilter,
    alias_columns,
    enrich_from_lookup,
)
from scrubline.llm.components import connected_components
from scrubline.llm.kernels import arrays, superminhash
from scrubline.llm.kernels.superminhash import SIGNATURE_SIZE
from scrubline.llm.kernels.union_find import find_roots
from scrubline.llm.pools import open_tiles, assign_pools
from scrubline.llm.runtime import (
    StoreFn,
    materialize_for_session,
    prepare_workers,
    scratch_tables,
)

_DOCUMENT_KEYS = ["id", "text_hash"]
_SHINGLE_SET_KEYS = ["set_high", "set_low"]
_CHUNK_BYTES = 512 * 1024
_BLOCK_WEIGHT = 500_000
# Fixed overhead added to each document's shingle count, which also caps the documents per block.
_DOCUMENT_WEIGHT = 1000
_MAX_FALSE_NEGATIVE_RATE = 1e-4


def rows_per_band(threshold: float) -> int:
    """Return the largest band size with a false negative rate of at most 1e-4 at ``threshold``."""
    miss_rates = {
        r: (1 - threshold**r) ** (SIGNATURE_SIZE // r)
        for r in range(1, SIGNATURE_SIZE + 1)
    }
    return max(
        (rows for rows, rate in miss_rates.items() if rate <= _MAX_FALSE_NEGATIVE_RATE),
        default=1,
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = _BLOCK_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag for each group's representative id.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. Two documents are connected
    if the Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component. Ids must be integers. ``block_weight`` caps the
    number of shingles compared at once and does not limit the candidates.

    All rows are returned. A text shorter than a shingle has one shingle. Null, empty and blank
    texts have no shingles and match nothing. Rows with a null id also match nothing, have no
    component and are kept. Rows with the same id form one node. Existing columns with the output
    names are overwritten.
    """
    doc_keys, texts = _build_keyed_texts(docs, id_column, text_column)

    def build_output_columns(assignment: Column) -> dict[str, Column]:
        component = coalesce(assignment["component"], assignment["id"])
        return {
            "n_shingles": assignment["n_shingles"],
            "component_id": component,
            "kept": component.eqNullSafe(assignment["id"]),
        }

    assignments = _compute_duplicate_groups(
        texts, shingle_words, threshold, block_weight
    )
    return enrich_from_lookup(docs, doc_keys, assignments, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates`, deduplicated on id and text.

    The schema is unchanged. Documents that belong to no group are not shuffled.
    """
    doc_keys, texts = _build_keyed_texts(docs, id_column, text_column)
    assignments = _compute_duplicate_groups(
        texts, shingle_words, threshold, _BLOCK_WEIGHT
    )
    count_column = unique_column_name(docs, "repeats")

    def build_count_column(assignment: Column) -> dict[str, Column]:
        is_dropped = assignment["component"] < assignment["id"]
        return {
            count_column: when(is_dropped, 0).otherwise(
                coalesce(assignment["count"], lit(1))
            )
        }

    duplicates = assignments.filter("component < id OR count > 1")
    annotated = enrich_from_lookup(
        docs, doc_keys, duplicates, build_count_column, for_few=True
    )
    deduplicated = annotated.filter(col(count_column) == 1)
    if not assignments.filter("count > 1").isEmpty():
        deduplicated = deduplicated.union(
            annotated.filter(col(count_column) > 1).dropDuplicates(
                [id_column, text_column]
            )
        )
    return deduplicated.drop(count_column)


def _build_keyed_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[dict[str, Column], DataFrame]:
    doc_keys = {"id": col(id_column).cast("long"), "text_hash": xxhash64(text_column)}
    return doc_keys, docs.select(
        *alias_columns(doc_keys), col(text_column).alias("text")
    )


def _compute_duplicate_groups(
    texts: DataFrame, shingle_words: int, threshold: float, block_weight: int
) -> DataFrame:
    """Return each document's row ``count``, ``n_shingles`` and ``component`` (null if none)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    with scratch_tables(prepare_workers(texts.sparkSession)) as store:
        sketches = store(
            _compute_sketches(texts, shingle_words, rows_per_band(threshold))
        )
        eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        first_doc = F.min(struct(*_DOCUMENT_KEYS, "n_shingles", "bands")).alias("first")
        representatives = store(
            eligible.groupBy(*_SHINGLE_SET_KEYS)
            .agg(first_doc)
            .select(*_SHINGLE_SET_KEYS, "first.*")
        )
        exact_matches = eligible.join(
            representatives.select(*_SHINGLE_SET_KEYS, col("id").alias("original")),
            _SHINGLE_SET_KEYS,
        )

        members = _find_pool_members(representatives, store)
        candidates = join_with_prefilter(
            texts, members, _DOCUMENT_KEYS, "left_semi"
        ).dropDuplicates(_DOCUMENT_KEYS)
        search = _CandidatePoolSearch(
            store(candidates), shingle_words, threshold, block_weight, store
        )
        edges = search.links(members).union(
            exact_matches.filter("id <> original").select("id", "original")
        )
        components = connected_components(edges, store).withColumnRenamed("node", "id")
        doc_counts = sketches.groupBy(*_DOCUMENT_KEYS, "n_shingles").count()
        return materialize_for_session(doc_counts.join(components, "id", "left"))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_rows: int
) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set hash and LSH band keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _CHUNK_BYTES):
                shingles, offsets = superminhash.shingle_sets(
                    batch["text"][chunk], shingle_words
                )
                signatures = superminhash.compute_signatures(shingles, offsets)
                yield pa.record_batch(
                    {
                        **{name: batch[name][chunk] for name in _DOCUMENT_KEYS},
                        "n_shingles": np.diff(offsets),
                        "set_high": arrays.segment_sums(shingles, offsets).view(
                            np.int64
                        ),
                        "set_low": arrays.segment_sums(
                            arrays.mix64(shingles), offsets
                        ).view(np.int64),
                        "bands": arrays.matrix_to_list_array(
                            superminhash.band_keys(signatures, band_rows)
                        ),
                    }
                )

    long_fields = ", ".join(
        f"{name} long" for name in [*_DOCUMENT_KEYS, "n_shingles", *_SHINGLE_SET_KEYS]
    )
    return texts.mapInArrow(sketch_batches, f"{long_fields}, bands array<long>")


def _find_pool_members(representatives: DataFrame, store: StoreFn) -> DataFrame:
    """Return pool members with their ``weight`` and the total size of their buckets (``crowd``)."""
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    postings = representatives.select(
        *_DOCUMENT_KEYS, weight, explode("bands").alias("bucket")
    )
    total_bucket_size = F.sum("crowd").over(Window.partitionBy(*_DOCUMENT_KEYS))
    return store(assign_pools(postings, store).withColumn("crowd", total_bucket_size))


class _CandidatePoolSearch:
    """Finds edges that give each pool the same connected components as an all-pairs comparison."""

    def __init__(
        self,
        texts: DataFrame,
        shingle_words: int,
        threshold: float,
        weight: int,
        store: StoreFn,
    ):
        self._texts = texts
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._block_weight = weight
        self._store = store

    def links(self, members: DataFrame) -> DataFrame:
        """Find edges within blocks, then across blocks wherever two groups could still merge.

        The member with the largest total bucket size (the hub) is replicated to every block. Among
        edited copies of a text, this is the original, which is similar to all of them.
        """
        block_count = ceil(F.sum("weight") / self._block_weight).alias("blocks")
        hub = F.max(struct("crowd", *_DOCUMENT_KEYS)).alias("hub")
        pools = self._store(members.groupBy("pool").agg(block_count, hub))
        doc_hash = xxhash64(*_DOCUMENT_KEYS)
        is_hub = struct("crowd", *_DOCUMENT_KEYS) == col("hub")
        all_blocks = sequence(lit(0), col("blocks") - 1)
        blocks = when(is_hub, all_blocks).otherwise(array(pmod(doc_hash, "blocks")))
        edges = self._verified(
            members.join(pools, "pool").withColumn("tile", explode(blocks))
        )

        split_pools = pools.filter("blocks > 1")
        if split_pools.isEmpty():
            return edges
        components = connected_components(edges, self._store).withColumnRenamed(
            "node", "id"
        )
        split_members = members.join(split_pools, "pool", "left_semi").join(
            components, "id", "left"
        )
        split_members = self._store(
            split_members.withColumn("group", coalesce("component", "id"))
        )
        tiles = open_tiles(
            self._unsettled(split_members),
            ["pool"],
            doc_hash,
            self._block_weight,
            self._store,
        )
        return edges.union(
            self._verified(tiles.withColumn("tile", struct("low", "high")))
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match a member of another ``group``.

        Pages built from one template collide in the same buckets without being near duplicates.
        Shingles shared by all members of a group and by no other document cannot be in a
        cross-group intersection. Their count gives an upper bound on similarity, which prunes such
        pages without comparing them.
        """
        documents = self._store(members.select(*_DOCUMENT_KEYS, "group").distinct())
        texts = join_with_prefilter(self._texts, documents, _DOCUMENT_KEYS).select(
            "group", "text"
        )
        doc_count = count("*").alias("holders")
        exclusive_counts = self._store(
            _explode_group_shingles(texts, self._shingle_words)
            .groupBy("shingle")
            .agg(
                F.min("group").alias("group"),
                F.max("group").alias("last_group"),
                doc_count,
            )
            .filter(col("group") == col("last_group"))
            .groupBy("group", "holders")
            .agg(count("*").alias("exclusive"))
            .join(
                documents.groupBy("group").agg(doc_count),
                ["group", "holders"],
                "left_semi",
            )
        )
        shingle_count = col("weight") - _DOCUMENT_WEIGHT
        max_overlap = shingle_count - zeroifnull("exclusive")
        can_match = (
            max_overlap * self._threshold.denominator
            >= shingle_count * self._threshold.numerator
        )
        annotated = members.join(exclusive_counts, "group", "left")
        return self._store(annotated.filter(can_match).select(*members.columns))

    def _verified(self, tiled_members: DataFrame) -> DataFrame:
        """Return a spanning forest of the similar documents in each ``tile`` of each ``pool``."""
        shingle_words = self._shingle_words
        threshold = self._threshold

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = arrays.iter_sorted_groups(batches, "tile")
            return arrays.coalesce_batches(
                _cluster_tile(tile, shingle_words, threshold) for tile in tiles
            )

        tile_assignments = tiled_members.select(
            *_DOCUMENT_KEYS, xxhash64("pool", "tile").alias("tile")
        )
        return self._store(
            tile_assignments.join(self._texts.hint("merge"), _DOCUMENT_KEYS)
            .select("tile", "id", "text")
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(verify_tiles, "id long, root long")
        )


def _explode_group_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct ``shingle`` of each text, with the text's ``group``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _CHUNK_BYTES):
                shingles, offsets = superminhash.shingle_sets(
                    batch["text"][chunk], shingle_words
                )
                groups = np.repeat(batch["group"][chunk].to_numpy(), np.diff(offsets))
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "group": groups}
                )

    return texts.mapInArrow(explode_shingles, "shingle long, group long")


def _cluster_tile(
    tile: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> dict[str, np.ndarray]:
    shingles, offsets = superminhash.shingle_sets(tile["text"], shingle_words)
    intersections = superminhash.pairwise_intersection_sizes(shingles, offsets)
    sizes = np.diff(offsets)
    unions = sizes[:, None] + sizes - intersections
    is_similar = intersections * threshold.denominator >= unions * threshold.numerator
    ids = tile["id"].to_numpy()
    roots = ids[find_roots(len(ids), *np.nonzero(is_similar))]
    return {"id": ids[ids != roots], "root": roots[ids != roots]}
