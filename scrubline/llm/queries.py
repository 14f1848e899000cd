"""Predefined reports, each applying one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from scrubline.llm import corpus, spans
from scrubline.llm.columns import text_or_empty
from scrubline.llm.embedding_dedup import group_near_embeddings
from scrubline.llm.line_dedup import remove_repeated_lines
from scrubline.llm.merge_dropout import PieceCodec
from scrubline.llm.near_dedup import group_near_duplicates
from scrubline.llm.packing import pack_pieces
from scrubline.llm.secret_scan import BASE_RULES, find_secrets
from scrubline.llm.sharding import assign_shards, shard_for_key
from scrubline.llm.substring_dedup import remove_repeated_substrings

_SHARDS = 40


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_table(spark, folder, "documents").select("doc_id", "text")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report link counts and components of same-label embeddings with cosine similarity >= 0.98."""
    embeddings = corpus.read_table(spark, folder, "embeddings")
    grouped = group_near_embeddings(embeddings, threshold=0.98, label_column="label")
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removal stats for substrings of 50+ bytes seen in an earlier document."""
    return remove_repeated_substrings(
        _read_documents(spark, folder), min_length=50
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        spans.covered_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_findings(secrets: Column) -> Column:
        parts = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document piece's position in packed sequences of at most 4,096 tokens."""
    pieces = corpus.tokenize_and_chunk(_read_documents(spark, folder))
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(with_checksums, corpus.SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot with 40 shards, and its shard after adding a 41st."""
    text = text_or_empty("text").cast("binary")
    record_overhead = 16
    doc_metadata = _read_documents(spark, folder).select(
        "doc_id",
        (length(text).cast("long") + record_overhead).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, _SHARDS, tie_columns=["text_crc32"])
    return sharded.withColumn("grown_shard", shard_for_key(col("doc_id"), _SHARDS + 1))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report near-duplicate groups, linking documents that share 85% of their 3-word shingles."""
    grouped = group_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score, predicted label, and whether it was held out."""
    docs = _read_documents(spark, folder)
    score = corpus.fit_and_score_quality(
        docs, corpus.read_table(spark, folder, "labels")
    )
    return docs.select(
        "doc_id",
        corpus.is_held_out(col("doc_id")).alias("held_out"),
        score.alias("score"),
    ).withColumn("predicted", (col("score") >= corpus.MIN_QUALITY_SCORE).cast("int"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text after removing three-line windows seen earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, folder), window=3).select(
        "doc_id",
        "text",
        "n_lines",
        spans.covered_length(col("removed_lines")).alias("n_removed_lines"),
        size("removed_lines").cast("long").alias("n_removed_runs"),
    )


def dropout_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's piece ids with 10% BPE dropout, and whether the text round-trips."""
    codec = PieceCodec(spark, corpus.tokenizer_file("piece_bpe_32k.model"))
    ids = codec.encode(col("text"), col("doc_id"), dropout=0.1)
    encoded = _read_documents(spark, folder).withColumn("ids", ids)
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_pieces"),
        (codec.decode(col("ids")) == text_or_empty("text")).alias("lossless"),
    )
