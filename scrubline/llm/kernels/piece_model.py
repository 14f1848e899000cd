"""Tokenise text with a SentencePiece BPE vocabulary and seeded BPE-dropout.

A text starts as one symbol per character. A priority queue holds each adjacent pair that forms a
piece. The best-ranked pair, leftmost on ties, is popped and merged unless dropout skips it
(Provilkov et al., 2020). Dropout is determined by a hash of the text's key, the pair's position
and the piece.
"""

import heapq
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from scrubline.llm.kernels import arrays

_SPACE_MARK = "\u2581"
# Texts that fail to round-trip if a model normalises its input or lacks byte fallback.
_PROBES = ("  a  b ", "\ufb01\u00a0e\u0301\t\n", "\U0010fffd")
# Upper bounds of the span length buckets for vectorised merging. Longer spans are merged singly.
_WIDTHS = (1, 4, 8, 12, 16, 32, 128)
_SLOT_BITS = 19


class _PairHashTable:
    """An open-addressing hash table that maps a symbol pair to its merged piece id."""

    def __init__(self, merges: dict[tuple[int, int], int], sentinel_id: int):
        self._base = sentinel_id + 1
        self._bits = max(_SLOT_BITS, (4 * len(merges)).bit_length())
        self._keys = np.full(2**self._bits + len(merges), -1, np.int64)
        self._pieces = np.full(len(self._keys), sentinel_id, np.int64)
        keys = np.array([left * self._base + right for left, right in merges], np.int64)
        for key, slot, piece_id in zip(
            keys.tolist(), self._slots(keys).tolist(), merges.values()
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._pieces[slot] = key, piece_id

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> (64 - self._bits)
        ).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._base + right
        slots = self._slots(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._pieces[slots]


class PieceModel:
    """A BPE model with no text normalisation and byte fallback for unknown characters."""

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        if any(model.decode(model.encode(probe)) != probe for probe in _PROBES):
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        piece_ids = range(model.get_piece_size())
        # An extra sentinel id means "no symbol" and ranks after all pieces.
        self._nothing = len(piece_ids)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._prefix = (
            b" " if model.encode("a", out_type=str)[0][0] == _SPACE_MARK else b""
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }

        piece_bytes = dict.fromkeys(piece_ids, b"") | {
            piece_id: piece.encode() for piece, piece_id in vocab.items()
        }
        piece_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(piece_bytes.values(), pa.large_binary())
        costs = [*(-model.get_score(piece_id) for piece_id in piece_ids), np.inf]
        self._ranks = np.unique(costs, return_inverse=True)[1].astype(np.int32)
        self._merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = _PairHashTable(self._merges, self._nothing)
        self._symbols = np.full(0x110000, self._nothing, np.int32)
        for piece in (piece for piece in vocab if len(piece) == 1):
            self._symbols[ord(piece)] = vocab[piece]

        # A merge can only join two characters that are adjacent in some piece.
        bigrams = {pair for piece in vocab for pair in pairwise(map(ord, piece))}
        alphabet = sorted({code for pair in bigrams for code in pair})
        self._letters = np.zeros(0x110000, np.uint16)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        for left, right in bigrams:
            self._joinable[self._letters[left], self._letters[right]] = True

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode texts as id lists, empty for null. Each text's 64-bit key seeds its dropout."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        codes, offsets = arrays.code_points(
            self._prefix + text if text else b"" for text in raw_texts
        )
        symbols = self._symbols[codes].astype(np.int64)
        # A character's salt depends only on its text's key and its position in that text.
        salts = np.repeat(
            arrays.mix64(keys) - offsets[:-1].astype(np.uint64), np.diff(offsets)
        )
        salts += np.arange(len(codes), dtype=np.uint64)

        char_indices = self._letters[codes]
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[char_indices[:-1], char_indices[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in pairwise(_WIDTHS):
            if len(
                span_indices := np.flatnonzero(
                    (lengths > prev_width) & (lengths <= width)
                )
            ):
                self._merge_together(
                    symbols, salts, starts[span_indices], lengths[span_indices], dropout
                )
        for span_index in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(boundaries[span_index], boundaries[span_index + 1])
            symbols[span] = self._merge_alone(
                symbols[span].tolist(), salts[span], dropout
            )
        return self._with_byte_fallback(symbols, codes, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. Control ids and nulls produce no bytes."""
        data, piece_offsets = arrays.text_bytes(self._spellings.take(ids.flatten()))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = arrays.to_binary_array(
            data, piece_offsets[arrays.lengths_to_offsets(counts)]
        )
        unprefixed = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), unprefixed, texts)

    def _merge_together(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        dropout: float,
    ) -> None:
        """Apply vectorised merges to many short spans in place; consumed symbols become -1.

        Each span is a row of a grid, with at least one padding cell before the next span.
        """
        stride = int(lengths.max()) + 1
        rows = np.arange(len(starts))
        source_indices = arrays.concat_ranges(starts, lengths)
        cells = arrays.concat_ranges(rows * stride, lengths)
        grid = np.full(len(rows) * stride, self._nothing)
        grid[cells] = symbols[source_indices]
        next_index = np.arange(1, len(grid) + 1)
        prev_index = np.arange(-1, len(grid) - 1)
        merged_ids = np.empty_like(grid)
        sentinel_rank = self._ranks[self._nothing]
        merge_ranks = np.full(len(grid), sentinel_rank)

        def enqueue_pairs(left: np.ndarray) -> None:
            merged_ids[left] = piece_ids = self._pairs.find(
                grid[left], grid[next_index[left]]
            )
            merge_ranks[left] = self._ranks[piece_ids]

        enqueue_pairs(cells)
        while len(rows):
            offsets = merge_ranks.reshape(-1, stride).take(rows, axis=0).argmin(axis=1)
            active = np.flatnonzero(
                merge_ranks[rows * stride + offsets] < sentinel_rank
            )
            rows, offsets = rows[active], offsets[active]
            left = rows * stride + offsets
            merge_ranks[left] = sentinel_rank
            left = left[
                _survives_dropout(
                    salts[starts[rows] + offsets], merged_ids[left], dropout
                )
            ]
            right = next_index[left]
            grid[left], grid[right], merge_ranks[right] = (
                merged_ids[left],
                -1,
                sentinel_rank,
            )
            next_index[left] = successors = next_index[right]
            prev_index[successors] = left
            enqueue_pairs(left)
            predecessors = prev_index[left]
            enqueue_pairs(predecessors[grid[predecessors] != self._nothing])
        symbols[source_indices] = grid[cells]

    def _merge_alone(
        self, symbols: list[int], salts: np.ndarray, dropout: float
    ) -> list[int]:
        """Apply merges to one long span using a heap; consumed symbols become -1."""
        symbols = [*symbols, self._nothing]
        next_index = [*range(1, len(symbols)), -1]
        prev_index = [*range(-1, len(symbols))]
        heap = []

        def enqueue_pair(left: int) -> None:
            pair = symbols[left], symbols[next_index[left]]
            if (piece_id := self._merges.get(pair)) is not None:
                heapq.heappush(heap, (int(self._ranks[piece_id]), left, pair, piece_id))

        for position in range(len(salts)):
            enqueue_pair(position)
        while heap:
            _, left, pair, piece_id = heapq.heappop(heap)
            right = next_index[left]
            is_current = (symbols[left], symbols[right]) == pair
            if is_current and _survives_dropout(
                salts[left : left + 1], np.array([piece_id]), dropout
            ):
                symbols[left], symbols[right] = piece_id, -1
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                enqueue_pair(prev_index[left])
                enqueue_pair(left)
        return symbols[:-1]

    def _with_byte_fallback(
        self, symbols: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        positions = np.flatnonzero(symbols >= 0)
        is_unknown = symbols[positions] == self._nothing
        unknown_codes = codes[positions[is_unknown]]
        counts = np.ones(len(positions), np.int64)
        is_invalid_byte = (unknown_codes >= 0xDC80) & (unknown_codes <= 0xDCFF)
        utf8_lengths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codes, side="right"
        )
        counts[is_unknown] = np.where(is_invalid_byte, 1, utf8_lengths)
        fallback = unknown_codes.tobytes().decode("utf-32-le", "surrogatepass")
        fallback = np.frombuffer(fallback.encode(errors="surrogateescape"), np.uint8)
        ids = np.repeat(symbols[positions].astype(np.int32), counts)
        ids[ids == self._nothing] = self._byte_ids[fallback]
        return arrays.to_list_array(
            ids, arrays.lengths_to_offsets(counts)[np.searchsorted(positions, offsets)]
        )


def _survives_dropout(
    salts: np.ndarray, piece_ids: np.ndarray, dropout: float
) -> np.ndarray:
    return arrays.mix64(
        salts + piece_ids.view(np.uint64) * arrays.GOLDEN_RATIO_64
    ) >> 32 >= int(dropout * 2**32)


@lru_cache(maxsize=1)
def get_piece_model(serialized: bytes) -> PieceModel:
    """Return the model, cached per worker so its lookup tables are reused across tasks."""
    return PieceModel(serialized)
