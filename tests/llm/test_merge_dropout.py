"""Tests for SentencePiece encoding with merge dropout: library parity and round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from scrubline.llm.corpus import tokenizer_file
from scrubline.llm.kernels import piece_model
from scrubline.llm.merge_dropout import PieceCodec
from tests.llm.support import (
    create_docs_df,
    check_passthrough_columns,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return piece_model.get_piece_model(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = [
        *" " * 6,
        *"\n\t\0é梦😀\U0010fffd",
        "the",
        "tion",
        "Inter",
        "<s>",
        "<0x41>",
        "12",
        "...",
    ]
    parts += [" " * 40, "a" * 150, "international" * 12, "-" * 300]
    return [
        "",
        " ",
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)),
    ]


def encode(model, texts, dropout, first_key=0):
    return model.encode(pa.array(texts), first_key + np.arange(len(texts)), dropout)


def test_encoding_without_dropout_matches_sentencepiece(model, model_file, texts):
    assert encode(model, texts, 0).to_pylist() == SentencePieceProcessor(
        model_file
    ).encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_encoding_with_dropout_round_trips_through_both_decoders(
    model, model_file, texts, dropout
):
    ids = encode(model, texts, dropout)
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert SentencePieceProcessor(model_file).decode(ids[1:].to_pylist()) == texts[1:]


def test_vectorized_and_heap_encoders_skip_the_same_merges(model, texts, monkeypatch):
    vectorized_ids = encode(model, texts, 0.3)
    monkeypatch.setattr(piece_model, "_WIDTHS", (1,))
    assert encode(model, texts, 0.3) == vectorized_ids
    assert encode(model, texts[100:], 0.3, first_key=100) == vectorized_ids[100:]


def test_merges_are_skipped_at_the_dropout_rate(model):
    lengths = [len(ids) for ids in encode(model, ["a"] * 5000, 0.2).to_pylist()]
    assert lengths.count(2) / len(lengths) == pytest.approx(0.2, abs=0.02)


def test_edge_case_rows_round_trip_losslessly(spark, model_file):
    rows = [
        (1, None),
        (2, ""),
        (None, " ▁ a▁"),
        (3, random_text(1, 60_000)),
        (3, "x" * 20_000),
    ]
    # Deliberately corrupted for the test: these bytes are not valid UTF-8.
    corrupted_df = spark.sql("SELECT 4L, CAST(X'61FF20C3' AS STRING)")
    docs_df = with_clashing_columns(
        create_docs_df(spark, rows).union(corrupted_df), "ids"
    )
    codec = PieceCodec(spark, model_file)
    decoded = codec.decode(codec.encode(col("text"), col("doc_id")))
    actual = docs_df.withColumn("text", decoded == coalesce("text", lit(""))).collect()
    assert [row.text for row in check_passthrough_columns(actual)] == [True] * 6
    assert create_docs_df(spark, []).select(decoded).collect() == []
    assert (
        spark.range(1).select(codec.decode(lit(None).cast("array<int>"))).first()[0]
        == ""
    )


def test_segmentation_is_determined_by_seed_and_key(spark, model_file):
    codec = PieceCodec(spark, model_file)
    docs_df = create_docs_df(spark, zip([1, 1, 2], [random_text(1, 200)] * 3))
    encoded_columns = (
        codec.encode(col("text"), col("doc_id"), seed=seed) for seed in (0, 1)
    )
    actual = docs_df.repartition(3).select("doc_id", *encoded_columns).collect()
    assert len({(row[0], *row[1], *row[2]) for row in actual}) == 2
    assert len({tuple(ids) for row in actual for ids in row[1:]}) == 4
