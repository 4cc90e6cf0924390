"""Test the toxicity and quality classifiers on held-out data. The toxic terms are synthetic nonsense words."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from mailsieve.llm import queries
from mailsieve.llm.arrays import RollingHash, to_code_points
from mailsieve.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from mailsieve.llm.rules import (
    RuleTrainingConfig,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from mailsieve.llm.samples import LabelledSample, collect_labelled_sample
from mailsieve.llm.toxicity import (
    SubwordTrainingConfig,
    fit_toxicity_model,
    train_subword_classifier,
)
from mailsieve.runtime import create_small_dataframe
from tests.llm.corpus import documents, generate_junk, generate_prose, write_corpus
from tests.support import assert_same_rows, read_table_rows

SCORING_CASES = [
    (queries.toxicity_scores, "toxic", 3, 1),
    (queries.quality_scores, "quality", 4, 2),
]


def labels(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, label int")


def test_labelled_sample_is_bounded_complete_and_deterministic(spark):
    docs = documents(
        spark,
        [(i, f"text {i:03}") for i in range(100)] * 2 + [(None, "no id"), (100, None)],
    )
    labels_df = labels(
        spark,
        [(i, i % 2) for i in range(3, 101)] * 2
        + [(0, 0), (0, 1), (1, None), (2, 7), (None, 1)],
    )

    def sample_texts(df, max_rows, max_bytes):
        return collect_labelled_sample(
            df, labels_df, col("text"), max_rows, max_bytes, "doc_id", "text"
        ).inputs.to_pylist()

    full_sample = sample_texts(docs, 1000, 10_000)
    assert sorted(full_sample) == ["", *(f"text {i:03}" for i in range(3, 100))]
    assert sample_texts(docs.repartition(7), 10, 10_000) == full_sample[:10]
    assert "".join(sample_texts(docs, 1000, 60)) == "".join(full_sample)[:56]


def test_toxicity_flags_unseen_misspellings_but_not_benign_edge_cases(spark):
    rng = random.Random(0)
    insults = ["grobwitch", "snarfledump"]
    rows = [
        (
            i,
            f"{generate_prose(rng, 3)} {rng.choice(insults) * (i % 4 == 0)} {generate_prose(rng, 2)}",
        )
        for i in range(400)
    ]
    classifier = fit_toxicity_model(
        documents(spark, rows, ["label", "key"]),
        labels(spark, ((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows)),
    )
    misspelt = [
        f"{generate_prose(rng, 2)} {word}"
        for word in ("grobwitchh", "SNARFLEDUMPS!!", "snarfledunp")
    ]
    benign = [
        generate_prose(rng, 4),
        generate_prose(rng, 9000),
        "x" * 100_000,
        None,
        "",
        " \n",
    ]
    scored_df = documents(spark, enumerate(misspelt + benign)).select(
        "doc_id", classifier.score(col("text"))
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert (
        min(scores[:3]) >= 0.7 and max(scores[3:]) < 0.3 and len(set(scores[-3:])) == 1
    )


def test_toxicity_trains_on_eight_examples_per_class_and_scores_duplicates_equally(
    spark,
):
    rows = [
        (
            doc_id,
            f"you are a {'grobwitch' if doc_id % 2 else 'neighbour'} {string.ascii_lowercase[doc_id]}",
        )
        for doc_id in range(16)
    ]
    classifier = fit_toxicity_model(
        documents(spark, rows),
        labels(spark, ((doc_id, doc_id % 2) for doc_id, _ in rows)),
    )
    held_out_df = documents(
        spark,
        [(0, "what a grobwitch"), (0, "what a grobwitch"), (1, "what a neighbour")],
    )
    toxic_score, duplicate_score, benign_score = (
        score
        for _, score in sorted(
            held_out_df.select("doc_id", classifier.score(col("text"))).collect()
        )
    )
    assert toxic_score == duplicate_score >= 0.7 and benign_score < 0.3


def test_toxicity_detects_rare_insults_among_many_common_ones(spark):
    rng = random.Random(3)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(60)]
    common, rare = insults[:50], insults[50:]
    injected_words = common * 30 + rare * 15 + [""] * 4000
    docs = documents(
        spark, enumerate(f"{generate_prose(rng, 2)} {word}" for word in injected_words)
    )
    classifier = fit_toxicity_model(
        docs, labels(spark, enumerate(int(bool(word)) for word in injected_words))
    )
    held_out_df = documents(
        spark,
        enumerate(f"{generate_prose(rng, 2)} {word}" for word in rare + [""] * 10),
    )
    scores = [
        score
        for _, score in sorted(
            held_out_df.select("doc_id", classifier.score(col("text"))).collect()
        )
    ]
    assert min(scores[:10]) >= 0.7 and max(scores[10:]) < 0.3


def test_score_matches_softmax_of_mean_subword_embedding():
    rng = random.Random(4)
    config = SubwordTrainingConfig(epochs=15)
    texts = [f"{generate_prose(rng, 2)} {'grobwitch' * (i % 2)}" for i in range(60)]
    classifier = train_subword_classifier(
        LabelledSample(pa.array(texts), np.arange(60) % 2), config
    )
    embedding_by_bucket = dict(zip(classifier.buckets.tolist(), classifier.embeddings))

    def reference_probability(text):
        words = [
            f"<{word.strip(string.punctuation).lower()}>"
            for word in (text or "").split()
        ]
        subwords = [word for word in words if word != "<>"]
        subwords += [
            word[start : start + size]
            for word in words
            for size in config.gram_sizes
            for start in range(len(word) - size + 1)
        ]
        mean_embedding = np.zeros(config.dimensions)
        for subword in subwords:
            hashes = RollingHash().over(to_code_points(subword))(
                np.array([0]), np.array([len(subword)])
            )
            mean_embedding += embedding_by_bucket.get(
                int(hashes[0]) >> 64 - config.hash_bits, 0
            ) / len(subwords)
        exp_logits = np.exp(mean_embedding @ classifier.output + classifier.bias)
        return exp_logits[1] / exp_logits.sum()

    eval_texts = [
        *texts[:4],
        "GROBWICH!! é😀 a",
        "-- ...",
        "",
        None,
        "witch\twitch " + generate_prose(rng, 5),
    ]
    assert classifier.probabilities(pa.array(eval_texts)) == pytest.approx(
        list(map(reference_probability, eval_texts)), abs=1e-6
    )


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.4])
    targets = (
        rng.random(2000)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2]))
    ).astype(int)
    weights = fit_lasso_logistic(design_matrix, targets, 0.02)
    gradient = (
        design_matrix.T
        @ (1 / (1 + np.exp(-(design_matrix @ weights))) - targets)
        / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-3)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(1).random((3000, 3))
    targets = ((features[:, 0] > 0.3) & (features[:, 1] <= 0.6)).astype(int)
    ensemble = fit_rule_ensemble(
        dict(zip("abc", features[:2000].T)), targets[:2000], RuleTrainingConfig()
    )
    held_out_df = create_small_dataframe(
        spark, features[2000:].tolist(), "a double, b double, c double"
    )
    scores = np.array(
        held_out_df.select(ensemble.probability(struct("a", "b", "c"))).collect()
    ).ravel()
    held_out_features = dict(zip("abc", features[2000:].T))
    margins = sum(
        weight
        * np.all([condition.holds(held_out_features) for condition in rule], axis=0)
        for rule, weight in ensemble.weights.items()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-margins - ensemble.intercept)))
    assert (
        ((scores >= 0.7) == targets[2000:]).mean() > 0.99
        and len(ensemble.weights) < 20
        and " and " in str(ensemble)
    )


def test_text_statistics_match_expected_values(spark):
    docs = documents(spark, [(1, "Aa aa aa 12#.\nbb\n\nbb"), (2, None), (3, "")])
    stats = [
        tuple(row[1])
        for row in sorted(docs.select("doc_id", text_statistics(col("text"))).collect())
    ]
    assert stats[0] == pytest.approx(
        (
            6,
            14 / 6,
            5 / 6,
            4 / 6,
            2 / 6,
            10 / 14,
            0.1,
            2 / 14,
            1 / 14,
            1 / 14,
            2,
            1 / 3,
            1 / 3,
        )
    )
    assert stats[1] == stats[2] == (0,) * 13


def test_quality_filter_drops_junk_and_preserves_columns(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_prose(rng, rng.randint(1, 30)) if i % 3 else generate_junk(rng))
        for i in range(400)
    ]
    ensemble = fit_quality_model(
        documents(spark, rows),
        labels(spark, ((doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows[:340])),
    )
    prose_rows = [row for row in rows[340:] if row[0] % 3] + [
        (None, generate_prose(rng, 60))
    ] * 2
    docs = documents(spark, prose_rows + rows[342::3], ["score", "row", "statistics"])
    assert_same_rows(
        filter_by_quality(docs, ensemble, 0.7),
        [(*row, "extra", "extra", "extra") for row in prose_rows],
    )
    edge_case_rows = sorted(
        score_quality(
            documents(
                spark, enumerate([None, "", generate_prose(rng, 9000)]), ["score"]
            ),
            ensemble,
        ).collect()
    )
    assert edge_case_rows[0].score == edge_case_rows[1].score and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )


@pytest.mark.parametrize("query, name, n_folds, fold", SCORING_CASES)
def test_held_out_accuracy(spark, data_root, query, name, n_folds, fold):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row[name] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in scored_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            > 0.93
        )


@pytest.mark.parametrize("query, name, n_folds, fold", SCORING_CASES)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, query, name, n_folds, fold
):
    held_out_ids = [
        doc_id
        for doc_id in range(60)
        if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    ]
    rows = [(doc_id, f"word{doc_id % 2}", None, None, None) for doc_id in held_out_ids]
    data_dir = write_corpus(
        spark,
        tmp_path / "held_out",
        documents=rows,
        labels=[(doc_id, doc_id % 2, doc_id % 2) for doc_id in held_out_ids],
    )
    assert_same_rows(
        query(spark, data_dir), [(doc_id, True, 0.5, 0) for doc_id in held_out_ids]
    )
    assert query(spark, write_corpus(spark, tmp_path / "empty")).count() == 0
