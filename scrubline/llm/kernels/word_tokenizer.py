"""Fast encoding with a ``tokenizers`` file, by encoding each distinct word only once."""

import os
import re
from functools import lru_cache
from itertools import batched, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from scrubline.llm.kernels.arrays import text_bytes

_MOST_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_ENCODE_BATCH_SIZE = 256
_SENTINEL = "~"
_PROBE = (
    " It's  a\tprobe,\n\nof 12 words?\r\n e\N{COMBINING ACUTE ACCENT}\vand\f'more' "
)

# A plain word consists of Latin letters followed by optional punctuation from this set.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = '!"#$%&()*,-./:;?'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        pack(f"<{len(encoding)}I", *encoding.ids)
        for batch in batched(texts, _ENCODE_BATCH_SIZE)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


class WordTokenizer:
    """Produces the same ids as ``tokenizers``, as little-endian uint32, adding no special tokens.

    If a tokenizer discards whitespace, texts can be encoded word by word, and most words are cache
    hits. Most cache misses are plain words, which can be normalised with a translation table and
    passed directly to the tokenizer's model. Each fast path is enabled only if it reproduces the
    tokenizer's ids on a probe input.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = CharDelimiterSplit(" ")
        self._cache: dict[str, bytes] = {}

        probe_ids, sentinel_ids, *word_ids = _encode_texts(
            self._tokenizer, [_PROBE, _SENTINEL, *_PROBE.split()]
        )
        self._by_word = probe_ids == b"".join(word_ids) and len(sentinel_ids) == 4
        self._mark = int.from_bytes(sentinel_ids, "little")
        self._spellings = self._plain_spellings() if self._by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.values.dictionary_encode()
            distinct_word_ids = self._cached(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            ids_per_word = pa.array(distinct_word_ids, pa.large_binary()).take(
                dict_array.indices
            )
            data, word_offsets = text_bytes(ids_per_word)
            offsets = word_offsets[words.offsets.to_numpy()]
        else:
            ids_per_text = _encode_texts(self._tokenizer, texts.to_pylist())
            data, offsets = text_bytes(pa.array(ids_per_text, pa.large_binary()))
        return data.view("<u4"), offsets // 4

    def _plain_spellings(self) -> dict[int, str] | None:
        """Build the translation table for plain words, or return None if no fixed mapping works."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not pre_tokenizer or any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        ):
            return None
        char_map = {ord(" "): " "}
        for character in _LETTERS + _PUNCTUATION + _SENTINEL:
            normalized = (
                normalizer.normalize_str(character) if normalizer else character
            )
            char_map[ord(character)] = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        probe = [
            (_LETTERS, _PUNCTUATION),
            *((letter, punct) for letter in "aZß" for punct in _PUNCTUATION),
        ]
        fast_path_ids = _encode_texts(
            self._model_alone, [" ".join(word).translate(char_map) for word in probe]
        )
        return (
            char_map
            if fast_path_ids == _encode_texts(self._tokenizer, [*map("".join, probe)])
            else None
        )

    def _cached(self, words: list[str]) -> list[bytes]:
        ids_per_word = list(map(self._cache.get, words))
        if len(self._cache) > _MOST_CACHED_WORDS:
            self._cache = {
                word: ids for word, ids in zip(words, ids_per_word) if ids is not None
            }
        plain_misses, other_misses = {}, {}
        for i in [i for i, ids in enumerate(ids_per_word) if ids is None]:
            if match := self._spellings and _PLAIN_WORD.fullmatch(words[i]):
                plain_misses[i] = " ".join(match.groups()) if match[2] else match[1]
            else:
                other_misses[i] = words[i]
        for misses in (plain_misses, other_misses):
            for indices in batched(misses, _ENCODE_BATCH_SIZE):
                encoded = self._together(
                    [misses[i] for i in indices], are_plain=misses is plain_misses
                )
                for i, ids in zip(indices, encoded):
                    ids_per_word[i] = ids
                    if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                        self._cache[words[i]] = ids
        return ids_per_word

    def _together(self, words: list[str], are_plain: bool) -> list[bytes]:
        """Encode words as one sentinel-delimited text, since per-text overhead dominates the cost.

        Falls back to encoding each word separately if the sentinel count shows that a word also
        produced the sentinel's id.
        """

        def encode_batch(texts: list[str]) -> list[bytes]:
            if are_plain:
                return _encode_texts(
                    self._model_alone, [t.translate(self._spellings) for t in texts]
                )
            return _encode_texts(self._tokenizer, texts)

        (joined_ids,) = encode_batch([f" {_SENTINEL} ".join(words)])
        sentinel_offsets = (
            4 * np.flatnonzero(np.frombuffer(joined_ids, "<u4") == self._mark)
        ).tolist()
        if len(sentinel_offsets) != len(words) - 1:
            return encode_batch(words)
        return [
            joined_ids[start + 4 : end]
            for start, end in pairwise([-4, *sentinel_offsets, len(joined_ids)])
        ]


@lru_cache(maxsize=1)
def get_word_tokenizer(definition: str) -> WordTokenizer:
    """Return the worker's tokenizer for ``definition``, reusing its word cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)
