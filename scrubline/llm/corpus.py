"""Preprocessing helpers and settings for a corpus folder with one ``<name>.parquet`` per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from scrubline.llm.packing import tokenize_into_pieces
from scrubline.llm.quality import sample_labelled_texts, quality_score, train_classifier
from scrubline.llm.runtime import prepare_session

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3

_NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table."""
    return prepare_session(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return crc32(doc_id.cast("string").cast("binary")) % _NUM_FOLDS == 0


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier on the non-holdout labels and return its quality score for ``text``."""
    sample = sample_labelled_texts(
        docs, labels.filter(~is_held_out(col("doc_id"))), "quality"
    )
    return quality_score(docs.sparkSession, train_classifier(sample), col("text"))


def tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that each fit in a training sequence."""
    vocab_path = tokenizer_file("word_bpe_49k.json")
    return tokenize_into_pieces(docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
