"""Tests for the weakly supervised quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm import QualityClassifier
from loadbay.llm.quality import LabelModel
from tests.llm.support import documents, generate_text, with_conflicting_columns

TEXT_CORRUPTORS = [
    lambda text: " ".join(f"{word}#@%" for word in text.split()),
    lambda text: " ".join(f"{word}!!!" for word in text.upper().split()),
    lambda text: " / ".join(text.split()),
    lambda text: " ".join(text.split()[:1] * 80),
]


def make_corpus(seeds):
    return [generate_text(seed, 10 + seed % 150) for seed in seeds], [
        TEXT_CORRUPTORS[n % 4](generate_text(n, 80)) for n in seeds[::5]
    ]


@pytest.fixture(scope="module")
def training(spark):
    clean_texts, corrupted_texts = make_corpus(range(400))
    return with_conflicting_columns(
        documents(spark, [*clean_texts, *corrupted_texts, None, ""])
    )


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.train(training, sample_rows=300)


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.95, 0.9, 0.7, 0.5]
    accuracy_on_bad = [0.6, 0.9, 0.85, 0.5]
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 4)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 4)) < 0.8)

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_keeps_only_clean_texts_from_unseen_data(spark, classifier):
    clean_texts, corrupted_texts = make_corpus(range(1000, 1200))

    filtered_df = classifier.keep_good(
        documents(spark, [*clean_texts, "Yes.", *corrupted_texts])
    )

    assert [row.text for row in filtered_df.collect()] == [*clean_texts, "Yes."]


def test_classifier_is_identical_after_repartitioning_and_reloading(
    spark, training, classifier, tmp_path
):
    QualityClassifier.train(training.repartition(5), sample_rows=300).save(
        spark, str(tmp_path / "model.json")
    )

    reloaded = QualityClassifier.load(spark, str(tmp_path / "model.json"))

    assert reloaded.weights.tolist() == classifier.weights.tolist()
    assert (
        reloaded.label_model.accuracy_on_bad.tolist()
        == classifier.label_model.accuracy_on_bad.tolist()
    )


def test_preserves_edge_case_rows_and_scores_long_text_without_truncation(
    spark, classifier
):
    clean_text = generate_text(1, 200)
    long_corrupted_text = (
        f"{generate_text(1, 2000)} {TEXT_CORRUPTORS[0](generate_text(2, 200_000))}"
    )
    docs = [
        (None, clean_text, None),
        (1, clean_text),
        (1, clean_text),
        (2, None),
        (3, " \n"),
        (4, long_corrupted_text),
    ]
    docs = with_conflicting_columns(documents(spark, docs))

    result_df = classifier.classify(docs)

    assert (
        result_df.drop("quality_score", "kept").collect() == docs.drop("kept").collect()
    )
    assert [row.kept for row in result_df.collect()] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert classifier.keep_good(docs).collect() == docs.collect()[:3]


@pytest.mark.parametrize("seeds", [range(0), range(50)], ids=["no rows", "no junk"])
def test_keeps_all_documents_in_clean_corpus(spark, seeds):
    df = documents(spark, make_corpus(seeds)[0])

    classifier = QualityClassifier.train(df)

    assert classifier.keep_good(df).count() == len(seeds)
    assert classifier.keep_good(documents(spark, [generate_text(77, 99)])).count() == 1
