"""Tests for the quality classifier on held-out texts. The low-quality examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from scrubline.llm.kernels.subword_model import extract_features
from scrubline.llm.quality import sample_labelled_texts, quality_score, train_classifier
from scrubline.sources.literals import create_literal_df
from tests.llm.support import (
    create_docs_df,
    check_passthrough_columns,
    random_text,
    with_clashing_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(number):
    """Return a (text, label) pair. One in five is junk: all caps, symbol spam or a repeated word."""
    rng = random.Random(number)
    words = random_words(rng, rng.randint(20, 200))
    junk_texts = [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join([max(words, key=len)] * len(words)),
    ]
    return (" ".join(words), 1) if number % 5 else (junk_texts[number % 3], 0)


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*map(example, range(400)))
    return train_classifier(pa.table({"text": texts, "label": labels}))


def test_classifies_held_out_texts_accurately(spark, model):
    held_out_df = create_literal_df(
        spark, [*map(example, range(1000, 1300))], "text string, label int"
    )
    scored_rows = held_out_df.select(
        "label", quality_score(spark, model, col("text"))
    ).collect()
    assert np.mean([(score >= 0.3) == label for label, score in scored_rows]) >= 0.99


def test_features_include_words_bigrams_and_character_ngrams():
    feature_groups = extract_features(pa.array(["a größe", None, "xy"]), 20)
    counts = [np.diff(offsets).tolist() for _, offsets in feature_groups]
    assert counts == [[2, 0, 1], [1, 0, 0], [6, 0, 2], [4, 0, 1], [3, 0, 0]]


def test_score_matches_softmax_over_mean_embeddings(model):
    text = pa.array([f"{example(1)[0]} {example(5)[0]}"])
    embedding_groups = [
        model.embeddings[buckets] for buckets, _ in extract_features(text, 19)
    ]
    doc_embedding = np.mean(
        [group.sum(axis=0) / (len(group) + 8) for group in embedding_groups], axis=0
    )
    exp_logits = np.exp(doc_embedding @ model.weights + model.bias)
    assert model.scorer().score(text)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-3
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    text_with_junk_suffix = (
        f"{random_text(1, 5000)} {random_text(2, 60_000).replace(' ', '$$$ ')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, random_text(3, 50)),
        *[(4, random_text(3, 50))] * 2,
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, [*rows, (5, text_with_junk_suffix)]), "score"
    )
    score = quality_score(spark, model, col("text"))
    scored_rows = check_passthrough_columns(
        docs_df.withColumn("score", score).collect()
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert 0 < scores[1] == scores[2] == scores[3] < 1
    assert scores[None] == scores[4] > 0.9 and scores[5] < 0.1
    assert create_docs_df(spark, []).select(score).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_docs_df(spark, [(n, f"text {n:05}") for n in range(500)])
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(-5000, 400)], LABELS_SCHEMA
    )
    sample = sample_labelled_texts(docs_df, labels_df, "quality", max_examples=50)
    assert len(sample) == 50
    assert (
        sample_labelled_texts(
            docs_df.repartition(7), labels_df, "quality", 50, max_bytes=205
        )
        == sample[:20]
    )


def test_handles_edge_case_labels(spark):
    docs_df = create_docs_df(
        spark, [(1, "tie"), (1, "tie"), (2, None), (3, "other"), (None, "no id")]
    )
    labels = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (9, 1),
    ]
    labels = create_literal_df(spark, labels, LABELS_SCHEMA)
    sample = sample_labelled_texts(with_clashing_columns(docs_df), labels, "quality")
    assert sorted(zip(*sample.to_pydict().values())) == [("", 0), ("tie", 1)]


def test_empty_training_set_gives_neutral_score(spark):
    sample = sample_labelled_texts(
        create_docs_df(spark, []),
        create_literal_df(spark, [], LABELS_SCHEMA),
        "quality",
    )
    assert train_classifier(sample).scorer().score(pa.array(["any text"])).tolist() == [
        0.5
    ]
