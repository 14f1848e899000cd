"""A linear text classifier over averaged subword embeddings (Joulin et al., 2016).

A document vector is the average of five mean embeddings: words, word bigrams, and character 3-,
4- and 5-grams. Averaging per feature type keeps a word's many n-grams from outweighing the word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scrubline.llm.kernels import arrays

_CHAR_NGRAM_SIZES = range(3, 6)
_CHUNK_BYTES = 128 * 1024
# Each mean includes this many zero vectors, which smooths short texts toward the prior.
_PADDING = 8
# Every example updates the softmax layer, so it uses a lower learning rate than the embeddings.
_OUTPUT_LEARNING_RATE = 0.003

RaggedArray = tuple[np.ndarray, np.ndarray]


def extract_features(texts: pa.Array, bucket_bits: int) -> list[RaggedArray]:
    """Hash words, word bigrams and character n-grams into buckets, one ragged array per type."""
    words, word_offsets = arrays.word_hashes(texts)
    bigram_counts = np.maximum(np.diff(word_offsets) - 1, 0)
    bigram_starts = arrays.concat_ranges(word_offsets[:-1], bigram_counts)
    # Subtracting maps all doubled words to one bucket, so repetition is learned for any word.
    bigrams = words[bigram_starts] - words[bigram_starts + 1]
    features = [
        (words, word_offsets),
        (bigrams, arrays.lengths_to_offsets(bigram_counts)),
    ]

    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    code_points, offsets = arrays.code_points(b" " + text + b" " for text in raw_texts)
    in_word = ~arrays.is_space(code_points)
    code_points = np.where(in_word, code_points, ord(" ")).astype(np.uint64)
    # An n-gram may start or end with a space, but must not contain one in between.
    ngrams = code_points * arrays.GOLDEN_RATIO_64
    is_valid = np.ones(len(code_points), bool)
    for size in range(2, _CHAR_NGRAM_SIZES.stop):
        ngrams = (ngrams[:-1] + code_points[size - 1 :]) * arrays.GOLDEN_RATIO_64
        is_valid = is_valid[:-1] & in_word[size - 2 : -1] if size > 2 else is_valid[:-1]
        if size in _CHAR_NGRAM_SIZES:
            starts = np.flatnonzero(is_valid)
            features.append((ngrams[starts], np.searchsorted(starts, offsets)))
    return [
        ((hashes >> (64 - bucket_bits)).view(np.int64), offsets)
        for hashes, offsets in features
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, plus a softmax layer over the document's mean embedding."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self) -> "Scorer":
        """Collapse the two-class model into an equivalent scorer with one weight per bucket."""
        contrast = np.array([-1, 1], np.float32)
        return Scorer(
            self.embeddings @ (self.weights @ contrast), float(self.bias @ contrast)
        )


@dataclass(frozen=True)
class Scorer:
    """Per-bucket and bias contributions to the log odds of class 1."""

    log_odds: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text. Texts with no words use only the bias."""
        logits = np.full(len(texts), self.bias)
        for chunk in arrays.slice_by_bytes(texts, _CHUNK_BYTES):
            features = extract_features(
                texts[chunk], len(self.log_odds).bit_length() - 1
            )
            for buckets, offsets in features:
                non_empty = np.flatnonzero(counts := np.diff(offsets))
                sums = np.add.reduceat(
                    self.log_odds[buckets], offsets[non_empty], dtype=np.float64
                )
                logits[chunk][non_empty] += (
                    sums / (counts[non_empty] + _PADDING) / len(features)
                )
        return _softmax(np.column_stack([np.zeros_like(logits), logits]))[:, 1]


def _build_feature_bags(
    texts: pa.Array, bucket_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their weights in the document vector."""
    bags = []
    for chunk in arrays.slice_by_bytes(texts, _CHUNK_BYTES):
        features = extract_features(texts[chunk], bucket_bits)
        for i in range(chunk.stop - chunk.start):
            doc_features = [
                buckets[offsets[i] : offsets[i + 1]] for buckets, offsets in features
            ]
            counts = np.array([len(type_buckets) for type_buckets in doc_features])
            buckets, inverse = np.unique(
                np.concatenate(doc_features), return_inverse=True
            )
            weights = np.bincount(
                inverse, np.repeat(1 / (counts + _PADDING) / len(doc_features), counts)
            )
            bags.append((buckets.astype(np.int32), weights.astype(np.float32)))
    return bags


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    bucket_bits: int,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> SubwordModel:
    """Minimise two-class cross-entropy with SGD, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**bucket_bits, dimensions), np.float32)
    weights = (rng.standard_normal((dimensions, 2)) / dimensions**0.5).astype(
        np.float32
    )
    bias = np.log(np.bincount(labels, minlength=2) + 1).astype(np.float32)
    bags = _build_feature_bags(texts, bucket_bits)
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example in enumerate(example_order):
        rate = learning_rate * (1 - step / len(example_order))
        buckets, bag_weights = bags[example]
        rows = embeddings.take(buckets, axis=0)
        doc_vector = bag_weights @ rows
        error = _softmax(doc_vector @ weights + bias)
        error[labels[example]] -= 1
        if len(buckets):
            # Scale the update so the mean embedding's step size is independent of document length.
            rows -= np.outer(
                bag_weights * (rate / (bag_weights @ bag_weights)), weights @ error
            )
            embeddings[buckets] = rows
        weights -= rate * _OUTPUT_LEARNING_RATE * np.outer(doc_vector, error)
        bias -= rate * _OUTPUT_LEARNING_RATE * error
    return SubwordModel(embeddings, weights, bias)
