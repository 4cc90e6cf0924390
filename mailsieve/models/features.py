"""Term count and TF-IDF features for cleaned emails, fitted on the training set only."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    log,
    size,
    sqrt,
    zip_with,
)

from mailsieve.errors import InputError
from mailsieve.functions import text
from mailsieve.models.saving import load_artifact, save_artifact
from mailsieve.operators.lookup import Lookup
from mailsieve.operators.ordering import number_rows
from mailsieve.operators.splits import TRAIN, Split
from mailsieve.operators.vectors import build_sparse_vectors, build_term_entries
from mailsieve.operators.vocabulary import explode_tokens
from mailsieve.storage import materialize


def extract_cleaned_terms(
    mails: DataFrame, keep_cols: Sequence[str], stop_words: Collection[str]
) -> DataFrame:
    """Clean the ``email`` column and return ``keep_cols`` with the cleaned text's length ``n_chars`` and ``terms``."""
    cleaned = mails.select(
        *keep_cols, text.clean_text("email", stop_words).alias("_cleaned")
    )
    return cleaned.select(
        *keep_cols,
        length("_cleaned").alias("n_chars"),
        text.terms("_cleaned").alias("terms"),
    )


def compute_tfidf(
    cleaned: DataFrame,
    keep_cols: Sequence[str],
    vocabulary: Lookup,
    lookup_cols: Sequence[str] = (),
) -> DataFrame:
    """Extend ``build_sparse_vectors`` with the unnormalized TF-IDF array ``raw`` and its L2 ``norm``."""
    return (
        build_sparse_vectors(
            cleaned, keep_cols, col("terms"), vocabulary, ["idf", *lookup_cols]
        )
        .withColumn("raw", zip_with("counts", "idf", lambda tf, idf: tf * idf))
        .withColumn(
            "norm", sqrt(aggregate("raw", lit(0.0), lambda acc, x: acc + x * x))
        )
    )


def train_spam_share(split: Split) -> float:
    """Return the fraction of spam in the training set, which must contain both classes."""
    return spam_share(split.part(TRAIN))


def spam_share(train_df: DataFrame) -> float:
    """Like ``train_spam_share``, but takes the training DataFrame directly."""
    n_train, n_spam = train_df.agg(count("*"), count_if(col("target") == 1)).first()
    _require_both_classes(n_train, n_spam)
    return n_spam / n_train


def validate_training_vectors(train_df: DataFrame) -> int:
    """Raise unless both classes are present. Return the entry count: one per email plus one per term in each."""
    stats_df = train_df.agg(
        count("*"), count_if(col("target") == 1), F.sum(size("term_ids") + 1)
    )
    n_train, n_spam, n_entries = stats_df.first()
    _require_both_classes(n_train, n_spam)
    return n_entries


def _require_both_classes(n_train: int, n_spam: int) -> None:
    if n_spam in (0, n_train):
        missing = "ham" if n_spam else "spam"
        raise InputError(
            f"the training set lacks a class: none of its {n_train} mails is {missing}"
        )


@dataclass(frozen=True)
class TermFeatures:
    """Fitted state needed to featurize new emails in the same way as the training set."""

    stop_words: frozenset[str]
    # One row per training ``term``, with its ``term_id`` (in code point order) and document frequency ``n_mails``.
    vocabulary: DataFrame
    n_terms: int
    n_train: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_train: int, stop_words: Collection[str]
    ) -> "TermFeatures":
        """Build term ids and document frequencies from the training set's ``extract_cleaned_terms`` output."""
        doc_freqs = (
            explode_tokens(train_df, array_distinct("terms"))
            .groupBy("term")
            .agg(count("*").alias("n_mails"))
        )
        vocabulary, n_terms = number_rows(doc_freqs, ["term"], "term_id")
        return cls(frozenset(stop_words), vocabulary, n_terms, n_train)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermFeatures":
        """Load features written by ``save``."""
        vocabulary, settings = load_artifact(spark, path)
        return cls(
            frozenset(settings["stop_words"]),
            vocabulary,
            settings["n_rows"],
            settings["n_train"],
        )

    def save(self, path: str) -> None:
        """Save the vocabulary with its document frequencies, the training set size and the stop words."""
        save_artifact(
            self.vocabulary,
            path,
            {"n_train": self.n_train, "stop_words": sorted(self.stop_words)},
            self.n_terms,
        )

    @property
    def weighted_terms(self) -> DataFrame:
        """Each ``term`` with its ``term_id`` and its smoothed inverse document frequency ``idf``."""
        idf = log((1 + self.n_train) / (1 + col("n_mails"))) + 1
        return self.vocabulary.select("term", "term_id", idf.alias("idf"))

    @cached_property
    def lookup(self) -> Lookup:
        """``weighted_terms`` as a lookup table keyed by ``term``."""
        return Lookup(self.weighted_terms, "term")

    def counts(self, cleaned: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``term``, ``term_id`` and ``n_times`` for each email and in-vocabulary term."""
        return build_term_entries(cleaned, keep_cols, col("terms"), self.lookup).select(
            *keep_cols, "term", "term_id", "n_times"
        )

    def tfidf(self, cleaned: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, each in-vocabulary ``term`` and its ``tfidf`` weight, L2-normalized per email."""
        entries = inline(arrays_zip("term", "raw"))
        weighted = compute_tfidf(cleaned, keep_cols, self.lookup, ["term"]).select(
            *keep_cols, "norm", entries
        )
        return weighted.select(
            *keep_cols, "term", (col("raw") / col("norm")).alias("tfidf")
        )

    def vectors(self, cleaned: DataFrame) -> DataFrame:
        """Replace each email's ``terms`` with the parallel arrays ``term_ids``, ``counts`` and ``tfidf``."""
        keep_cols = cleaned.drop("terms").columns
        # If the lambda referenced the norm column directly, Spark would inline it and recompute it for every term.
        tfidf = zip_with(
            "raw", array_repeat("norm", size("raw")), lambda raw, norm: raw / norm
        )
        return compute_tfidf(cleaned, keep_cols, self.lookup).select(
            *keep_cols, "term_ids", "counts", tfidf.alias("tfidf")
        )


@dataclass(frozen=True)
class Corpus:
    """A split dataset, cleaned once, with features fitted on its training set. Can be shared across models."""

    key: str
    # Output of ``extract_cleaned_terms``, including the key, ``split_name`` and ``target`` columns.
    cleaned: Split
    features: TermFeatures

    @classmethod
    def prepare(cls, mails: Split, key: str, stop_words: Collection[str]) -> "Corpus":
        """Clean the emails and fit the features. Requires a unique ``key`` plus ``email`` and ``target`` columns."""
        cleaned = Split(
            materialize(
                extract_cleaned_terms(
                    mails.rows, [key, "split_name", "target"], stop_words
                )
            ),
            mails.sizes,
        )
        return cls(
            key,
            cleaned,
            TermFeatures.fit(cleaned.part(TRAIN), mails.sizes[TRAIN], stop_words),
        )

    @cached_property
    def train_spam_share(self) -> float:
        """The fraction of spam in the training set. Raises ``InputError`` if either class is missing."""
        return train_spam_share(self.cleaned)

    @cached_property
    def vectors(self) -> Split:
        """``TermFeatures.vectors`` for all emails, materialized on first access."""
        return Split(
            materialize(self.features.vectors(self.cleaned.rows)), self.cleaned.sizes
        )

    def with_vectors(self) -> "Corpus":
        """Materialize ``vectors`` and return this corpus, so filters fitted concurrently do not each compute them."""
        self.vectors.require(TRAIN)
        return self
