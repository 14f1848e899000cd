"""Tests for tokenizing documents into pieces and bounded-space best-fit packing."""

import random
from collections import Counter
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scrubline.llm.corpus import tokenizer_file
from scrubline.llm.kernels import word_tokenizer
from scrubline.llm.kernels.best_fit import BestFitPacker
from scrubline.llm.packing import pack_pieces, build_sequences, tokenize_into_pieces
from scrubline.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_DATA_CONF,
    create_docs_df,
    check_passthrough_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import override_conf

WORD_VOCABULARY = "word_bpe_49k.json"


def decode_token_ids(data):
    return tuple(np.frombuffer(data, "<u4").tolist())


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_best_fit_placement_matches_brute_force(open_bins):
    rng = random.Random(open_bins)
    lengths = [
        rng.choice([rng.randint(1, 100), rng.randint(1, 20), 50, 100])
        for _ in range(2000)
    ]
    packer = BestFitPacker(100, open_bins)
    bin_loads = Counter()
    free_capacities = []
    for length in lengths:
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
        free_capacities.append(100 - offset)
    assert free_capacities == brute_force.bounded_best_fit(lengths, 100, open_bins)


@pytest.mark.parametrize("length", [0, 11])
def test_packer_rejects_empty_or_oversized_items(length):
    with pytest.raises(ValueError):
        BestFitPacker(10, 1).place(length)


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_word_tokenizer_matches_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "_MOST_CACHED_WORDS", 50)
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    parts = [
        *" \t\n\v\f\r\x1c\x85\xa0\N{EM SPACE}",
        "it",
        "'s",
        "'",
        "ΟΔΟΣ",
        "e",
        "İ",
        "12",
    ]
    parts += ["\N{COMBINING ACUTE ACCENT}", "\N{COMBINING LONG SOLIDUS OVERLAY}"]
    parts += ["\N{HANGUL CHOSEONG KIYEOK}", "\N{HANGUL JUNGSEONG A}"]
    parts += [
        "<|endoftext|>",
        "😀",
        "!?",
        ".",
        ",",
        "word",
        "x" * 60,
        "\0",
        "<",
        "~",
        "a~",
    ]
    tokenizer = word_tokenizer.WordTokenizer(reference_tokenizer.to_str())
    for _ in range(5):
        texts = [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)),
        ]
        ids, offsets = tokenizer.encode(pa.array(["left out", *texts])[1:])
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]


def test_sequences_contain_all_pieces_of_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 9000)),
    ]
    rows += [(10 + count, "a " * count) for count in (62, 63, 64, 127)]
    path = tokenizer_file(WORD_VOCABULARY)
    reference_tokenizer = Tokenizer.from_file(path)
    expected = Counter(
        (doc_id, piece_index, 64 * piece_index, len(ids), ids)
        for doc_id, text in rows
        for piece_index, ids in enumerate(
            batched([*reference_tokenizer.encode(text or "").ids, 1], 64)
        )
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_clashing_columns(create_docs_df(spark, rows)), path, 64, 1
        ),
        64,
    )
    assert (
        Counter((*row[:4], decode_token_ids(row.ids)) for row in packed_df.collect())
        == expected
    )
    unpacked_pieces = Counter(
        decode_token_ids(row.ids)[start:end]
        for row in build_sequences(packed_df).collect()
        for start, end in zip(row.offsets, [*row.offsets[1:], 64])
    )
    assert unpacked_pieces == Counter(piece[-1] for piece in expected.elements())


def test_packing_is_contiguous_with_low_padding_under_document_skew(spark):
    rng = random.Random(3)
    lengths = [min(512, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(9000)]
    rows = [(rng.choice([0, n]), length) for n, length in enumerate(lengths)]
    pieces_df = create_literal_df(
        spark, [*rows, (1, None)], "doc_id bigint, length bigint"
    )
    with override_conf(spark, LARGE_DATA_CONF):
        packed_rows = pack_pieces(
            with_clashing_columns(pieces_df, "offset"), 512, lane_size=3000
        ).collect()
    sequences = {}
    for row in check_passthrough_columns(packed_rows):
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sequences.pop(None) == [(None, None)] and sum(
        map(len, sequences.values())
    ) == len(rows)
    for offsets, lengths in (
        zip(*sorted(placements)) for placements in sequences.values()
    ):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 512
    assert len(sequences) * 512 < 1.01 * sum(length for _, length in rows)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(
        create_docs_df(spark, []), tokenizer_file(WORD_VOCABULARY), 64, 1
    )
    assert build_sequences(pack_pieces(pieces_df, 64)).collect() == []
