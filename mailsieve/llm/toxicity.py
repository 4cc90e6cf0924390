"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of tricks for efficient text classification".

A text is represented by the mean embedding of its words' character n-grams, which feeds a linear softmax layer. Both
layers are trained jointly. An unseen misspelling still shares most of its n-grams with the intended word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from mailsieve.llm.arrays import RollingHash, to_code_points, concat_ranges, runs
from mailsieve.llm.samples import LabelledSample, collect_labelled_sample

_WORDS_PER_CHUNK = 2**13
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class SubwordTrainingConfig:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` limit the size of the labelled training sample.

    Subwords are hashed into ``2 ** hash_bits`` buckets. A bucket gets an embedding if it is over-represented in toxic
    texts, with a likelihood-ratio statistic of at least ``min_evidence``. The rest stay at zero, which prevents
    overfitting on the many rare subwords. Small samples cannot reach that threshold, so it is capped at half of the
    highest bucket's statistic.
    """

    max_rows: int = 10_000
    max_bytes: int = 24 * 2**20
    gram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    hash_bits: int = 22
    min_evidence: float = 15.0
    dimensions: int = 8
    epochs: int = 300
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. ``embeddings[i]`` embeds ``buckets[i]``; ``output`` and ``bias`` map the mean to two logits."""

    training: SubwordTrainingConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null or wordless texts are scored by the bias alone."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return score_texts(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch on the executor. Both layers are linear, so each distinct word is summed only once."""
        bags = _Bags.of(texts)
        bucket_weights = np.zeros(2**self.training.hash_bits, np.float32)
        bucket_weights[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        word_weights = np.zeros(len(bags.words))
        for word_idx, buckets in _hash_subwords(bags.words, self.training):
            weights = bucket_weights.take(buckets)
            nonzero = np.flatnonzero(weights)
            np.add.at(word_weights, word_idx[nonzero], weights[nonzero].astype(float))
        margins = (
            bags.sum_per_text(word_weights) / bags.n_subwords(self.training)
            + self.bias[1]
            - self.bias[0]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: SubwordTrainingConfig = SubwordTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SubwordClassifier:
    """Fit a classifier on the documents in ``labels`` (``id_col``, ``label``), where 1 is toxic and 0 is non-toxic.

    See ``collect_labelled_sample`` for sampling. No other column is read. With no labelled documents every score is
    0.5, and with a single class all scores are biased towards that class.
    """
    sample = collect_labelled_sample(
        docs, labels, col("text"), config.max_rows, config.max_bytes, id_col, text_col
    )
    return train_subword_classifier(sample, config)


def train_subword_classifier(
    sample: LabelledSample, config: SubwordTrainingConfig
) -> SubwordClassifier:
    """Train the embeddings, output weights and bias jointly with Adam, minimising softmax cross-entropy."""
    bags = _Bags.of(sample.inputs)
    n_texts = len(sample.labels)
    buckets = _select_subword_features(bags, sample.labels, config)
    text_idx, feature_idx, freqs = _subword_frequencies(bags, buckets, config)
    # Relative subword frequencies are tiny, so scale each feature by the inverse of its mean non-zero frequency.
    scales = np.bincount(feature_idx, minlength=len(buckets)) / np.bincount(
        feature_idx, freqs, len(buckets)
    )
    freqs = freqs * scales[feature_idx]

    rng = np.random.default_rng(config.seed)
    dim = config.dimensions
    params = embeddings, output, bias = (
        np.zeros((len(buckets), dim)),
        rng.normal(0, 0.1, (dim, 2)),
        np.zeros(2),
    )
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [0.0] * len(params)
    targets = np.eye(2)[sample.labels]
    for epoch in range(1, config.epochs + 1):
        logits = (
            _sum_rows_by_group(
                (embeddings @ output)[feature_idx] * freqs[:, None], text_idx, n_texts
            )
            + bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / max(
            n_texts, 1
        )
        d_bucket_logits = _sum_rows_by_group(
            d_logits[text_idx] * freqs[:, None], feature_idx, len(buckets)
        )
        for i, gradient in enumerate(
            [
                d_bucket_logits @ output.T,
                embeddings.T @ d_bucket_logits,
                d_logits.sum(axis=0),
            ]
        ):
            # A single second moment per tensor lets well-supported subwords learn faster than spurious ones.
            first_moments[i] += (1 - _ADAM_BETAS[0]) * (gradient - first_moments[i])
            second_moments[i] += (1 - _ADAM_BETAS[1]) * (
                np.max(gradient**2, initial=0) - second_moments[i]
            )
            denominator = (
                np.sqrt(second_moments[i] / (1 - _ADAM_BETAS[1] ** epoch)) + 1e-12
            )
            params[i][...] -= config.learning_rate * first_moments[i] / denominator
    return SubwordClassifier(
        config, buckets, embeddings * scales[:, None], output, bias
    )


class _Bags(NamedTuple):
    """Bags of words: the distinct ``words`` in angle brackets, plus the text and word index of each occurrence."""

    words: pa.Array
    text_of: np.ndarray
    word_of: np.ndarray
    n_texts: int

    @staticmethod
    def of(texts: pa.Array) -> "_Bags":
        word_lists = pc.utf8_split_whitespace(texts)
        raw = word_lists.flatten().dictionary_encode()
        cleaned = (
            pc.utf8_lower(pc.ascii_trim(raw.dictionary, string.punctuation))
            .cast(pa.string())
            .dictionary_encode()
        )
        words = pc.binary_join_element_wise("<", cleaned.dictionary, ">", "")
        word_idx = cleaned.indices.take(raw.indices).to_numpy()
        return _Bags(
            words, word_lists.value_parent_indices().to_numpy(), word_idx, len(texts)
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of, word_values[self.word_of], self.n_texts)

    def n_subwords(self, config: SubwordTrainingConfig) -> np.ndarray:
        lengths = pc.utf8_length(self.words).to_numpy()
        subwords_per_word = (lengths > 2) + sum(
            np.maximum(lengths - size + 1, 0) for size in config.gram_sizes
        )
        return np.maximum(self.sum_per_text(subwords_per_word), 1)


def _hash_subwords(
    words: pa.Array, config: SubwordTrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and hash buckets, covering each whole word and all of its n-grams."""
    hasher = RollingHash()
    shift = np.uint64(64 - config.hash_bits)
    for offset in range(0, len(words), _WORDS_PER_CHUNK):
        chunk = words.slice(offset, _WORDS_PER_CHUNK)
        lengths = pc.utf8_length(chunk).to_numpy()
        ends = lengths.cumsum()
        word_idx = np.arange(offset, offset + len(chunk))
        hash_range = hasher.over(
            to_code_points("".join(chunk.to_numpy(zero_copy_only=False)))
        )
        yield word_idx[lengths > 2], (hash_range(ends - lengths, ends) >> shift).view(
            np.int64
        )[lengths > 2]
        char_to_word = word_idx.repeat(lengths)
        remaining_chars = ends.repeat(lengths) - np.arange(ends[-1])
        for size in config.gram_sizes:
            starts = np.flatnonzero(remaining_chars >= size)
            yield char_to_word[starts], (
                hash_range(starts, starts + size) >> shift
            ).view(np.int64)


def _select_subword_features(
    bags: _Bags, labels: np.ndarray, config: SubwordTrainingConfig
) -> np.ndarray:
    """Select the buckets over-represented in toxic texts, using a G-test. Each word counts at most once per text."""
    pairs = np.sort(bags.text_of * len(bags.words) + bags.word_of)
    text_idx, word_idx = np.divmod(pairs[runs(pairs)[0]], len(bags.words))
    doc_freqs = [
        np.bincount(word_idx[labels[text_idx] == label], minlength=len(bags.words))
        for label in (0, 1)
    ]
    counts = np.zeros((2, 2**config.hash_bits), np.int32)
    for subword_to_word, buckets in _hash_subwords(bags.words, config):
        for label in (0, 1):
            np.add.at(
                counts[label],
                buckets,
                doc_freqs[label][subword_to_word].astype(np.int32),
            )
    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    observed = counts[:, candidates]
    expected = np.outer(counts.sum(axis=1) / max(counts.sum(), 1), observed.sum(axis=0))
    g_scores = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    g_scores *= observed[1] > expected[1]
    return candidates[
        (g_scores > 0)
        & (g_scores >= min(config.min_evidence, g_scores.max(initial=0) / 2))
    ]


def _subword_frequencies(
    bags: _Bags, buckets: np.ndarray, config: SubwordTrainingConfig
) -> tuple[np.ndarray, ...]:
    """Return the fraction of each text's subwords in each selected bucket, as a sparse matrix in COO format."""
    bucket_to_feature = np.full(2**config.hash_bits, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    word_keys = [np.empty(0, np.int64)]
    for word_idx, subword_buckets in _hash_subwords(bags.words, config):
        feature_idx = bucket_to_feature[subword_buckets]
        word_keys.append((word_idx * len(buckets) + feature_idx)[feature_idx >= 0])
    word_idx, feature_idx = np.divmod(np.sort(np.concatenate(word_keys)), len(buckets))
    n_features = np.bincount(word_idx, minlength=len(bags.words))
    starts = n_features.cumsum() - n_features

    partial_counts = [np.empty((2, 0), np.int64)]
    for offset in range(0, len(bags.word_of), _WORDS_PER_CHUNK):
        text_idx, words = (
            column[offset : offset + _WORDS_PER_CHUNK]
            for column in (bags.text_of, bags.word_of)
        )
        chunk_keys = (
            text_idx.repeat(n_features[words]) * len(buckets)
            + feature_idx[concat_ranges(starts[words], n_features[words])]
        )
        partial_counts.append(np.stack(np.unique(chunk_keys, return_counts=True)))
    # A text can span several chunks, so merge the partial counts.
    keys, counts = np.concatenate(partial_counts, axis=1)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    text_idx, feature_idx = np.divmod(unique_keys, len(buckets))
    return (
        text_idx,
        feature_idx,
        np.bincount(inverse, counts) / bags.n_subwords(config)[text_idx],
    )


def _sum_rows_by_group(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in values.T], axis=1
    )
