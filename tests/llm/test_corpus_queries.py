"""Tests for the built-in corpus queries and pipeline, using the sample corpus and edge cases."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scrubline.llm import queries
from scrubline.llm.corpus import tokenizer_file
from scrubline.sources.literals import create_literal_df
from scrubline.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    check_passthrough_columns,
    random_text,
    with_clashing_columns,
)
from tests.warehouses import read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in read_table(folder, "documents")}


def collect_by_id(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_embedding_groups(spark, folder):
    rows = [tuple(row.values()) for row in read_table(folder, "embeddings")]
    degrees = Counter(
        node for edge in brute_force.find_cosine_pairs(rows, 0.98) for node in edge
    )
    actual = collect_by_id(
        queries.embedding_groups(spark, folder).select("vec_id", "n_links")
    )
    assert actual == {row[0]: (degrees[i],) for i, row in enumerate(rows)}


def test_repeated_substrings(spark, folder, texts):
    def summarize(text, flags):
        retained = bytes(
            byte for byte, is_repeated in zip(text.encode(), flags) if not is_repeated
        )
        return (
            len(flags),
            sum(flags),
            len(brute_force.find_true_spans(flags)),
            sha256(retained).hexdigest(),
        )

    flags = brute_force.flag_repeated_bytes(texts.items(), 50)
    expected = {
        doc_id: summarize(text, flags[doc_id, text]) for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.repeated_substrings(spark, folder)) == expected


def test_secret_findings(spark, folder, texts):
    def summarize(secrets):
        serialized = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = Counter(kind for kind, _, _ in secrets)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized.encode()).hexdigest(),
        )

    expected = {
        doc_id: summarize(brute_force.find_base_secrets(text))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(queries.secret_findings(spark, folder).drop("spans")) == expected
    )


def test_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokens_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    actual = queries.packed_pieces(spark, folder).collect()
    assert {(row.doc_id, row.start, row.ids_crc32) for row in actual} == {
        (doc_id, start, zlib.crc32(token_ids[start : start + 4096]))
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    }
    assert (
        len({row.sequence_id for row in actual})
        <= sum(map(len, tokens_by_doc.values())) / 4096 + 3
    )


def test_document_shards(spark, folder, texts):
    actual = queries.document_shards(spark, folder).collect()
    assert all(
        row.grown_shard in (row.shard, 40) and 0 <= row.shard < 40 for row in actual
    )
    assert {row[:3] for row in actual} == {
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_near_duplicate_groups(spark, folder, texts):
    actual = queries.near_duplicate_groups(spark, folder).select(
        "doc_id", "component_id"
    )
    assert dict(actual.collect()) == brute_force.jaccard_components(
        texts.items(), 3, 85
    )


def test_quality_scores_generalize_to_held_out_labels(spark, sample_data, tmp_path):
    folder = sample_data / "sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    predictions = (
        queries.quality_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions.collect()]) >= 0.97
    )


def test_deduplicated_lines(spark, folder, texts):
    actual = queries.deduplicated_lines(spark, folder).select("doc_id", "text")
    assert dict(actual.collect()) == brute_force.without_repeated_lines(
        texts.items(), 3
    )


def test_dropout_segmentations(spark, folder, texts):
    actual = queries.dropout_segmentations(spark, folder).select("doc_id", "lossless")
    assert dict(actual.collect()) == dict.fromkeys(texts, True)


def test_pipeline_packs_only_deduplicated_high_quality_documents(spark, sample_data):
    # The smallest sample has too few labels to train on every kind of low-quality document.
    folder = str(sample_data / "sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_table(folder, "documents")}
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    labels = {row["doc_id"]: row["quality"] for row in read_table(folder, "labels")}
    components = brute_force.jaccard_components(texts.items(), 5, 50)
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert all(
        (doc_id in packed_ids) == label
        for doc_id, label in labels.items()
        if components[doc_id] == doc_id
    )


def run_stages(spark, docs, folder):
    """Run the pipeline on an unlabeled corpus and return the output rows of each stage."""
    create_literal_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(folder)), f"{folder}/{name}")
        results.append(docs.collect())
    return results


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    footer = "menu\nlegal\ncontact"
    long_text = random_text(1, 5000)
    # Dummy password, not a real credential.
    secret = "a passwd=made-up b"
    texts = [
        None,
        "",
        footer,
        f"own line\n{footer}",
        footer,
        long_text,
        f"{long_text} more",
        secret,
    ]
    rows = [
        (doc_id, text, None, "one", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[2], (None, "no id", "en", None, None)]
    extra_columns = ("kept", "secrets", "n_lines")
    docs = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), *extra_columns
    )
    scored, line_deduped, near_deduped, redacted, packed = run_stages(
        spark, docs, tmp_path
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(scored) == Counter(row[0] for row in rows)
    assert (
        count_ids(scored) - count_ids(line_deduped),
        count_ids(line_deduped) - count_ids(near_deduped),
    ) == ({4: 1}, {2: 1, 6: 1})
    assert all(
        row[name] == name
        for row in check_passthrough_columns(redacted)
        for name in extra_columns
    )
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted} == {
        0: (None, None),
        1: ("", None),
        2: (footer, len(footer)),
        3: ("own line", 8),
        5: (long_text, len(long_text)),
        7: ("a [REDACTED] b", 14),
        None: ("no id", None),
    }
    assert (
        count_ids(row for row in packed if row.piece == 0)
        == count_ids(redacted)
        == count_ids(near_deduped)
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        run_stages(spark, create_literal_df(spark, [], DOCUMENTS_SCHEMA), tmp_path)
        == [[]] * 5
    )
