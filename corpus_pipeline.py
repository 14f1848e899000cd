"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the session, the output of the previous stage, and the corpus directory ``sf_dir``.
All but the last preserve the input columns and update ``n_chars`` when the text changes. Extra
columns are passed through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from scrubline.llm import corpus
from scrubline.llm.line_dedup import remove_repeated_lines
from scrubline.llm.near_dedup import drop_near_duplicates
from scrubline.llm.packing import pack_pieces
from scrubline.llm.runtime import materialize_for_session, scratch_tables
from scrubline.llm.secret_scan import find_secrets, redacted


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in ``row`` to avoid name collisions."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unwrap_documents(wrapped_df: DataFrame, is_changed: Column) -> DataFrame:
    """Restore the original document columns with the updated text."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return wrapped_df.select(row.alias("row")).select("row.*")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Scores depend only on the text, so duplicate rows and null ids get no special handling. Null and
    empty texts get the classifier's prior score. If there are no labels, all documents are kept.
    """
    score = corpus.fit_and_score_quality(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= corpus.MIN_QUALITY_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop any documents left blank as a result.

    Shorter texts, including null and empty ones, are unchanged. Exact duplicate rows count once in
    this stage, and rows with a null id are ordered last.
    """
    cleaned_df = remove_repeated_lines(_wrap_documents(docs), window=3)
    is_changed = size("removed_lines") > 0
    return _unwrap_documents(
        cleaned_df.filter(~is_changed | col("text").rlike(r"\S")), is_changed
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of documents that share 80% of their five-word shingles.

    Rows with the same id and text are deduplicated. Otherwise, documents with no words or a null
    id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null texts stay null."""
    scanned_df = find_secrets(_wrap_documents(docs))
    redacted_df = scanned_df.withColumn("text", redacted(col("text"), col("secrets")))
    return _unwrap_documents(redacted_df, size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Every row is packed, including duplicates and null ids. A null or empty text is one token.
    """
    chunks_df = corpus.tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    packed_df = pack_pieces(chunks_df, corpus.SEQUENCE_TOKENS)
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_for_session(final_stage(spark, docs, sf_dir))
