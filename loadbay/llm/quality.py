"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates
each function's accuracy from their agreement, which gives every document a probability of being good. These soft
labels train a logistic regression model on hashed features. That model makes the final prediction, even when all
labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.llm.common.arrays import to_binary_array, flatten_binary_array
from loadbay.llm.common.columns import document_text
from loadbay.llm.common.tasks import map_batches, map_values
from loadbay.llm.text_signals import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    SparseFeatures,
    extract_hashed_features,
    apply_labelling_functions,
)
from loadbay.storage import Storage

# Prior accuracy of every labelling function, and the strength of that prior as a pseudo-count of documents.
_ASSUMED_ACCURACY, _ASSUMED_DOCUMENTS = 0.9, 2
_MAX_EM_STEPS = 500
_DESCENT_STEPS = 600
_ROWS_PER_STEP = 200
_MOMENTUM = 0.9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labelling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit to distinct vote patterns and their ``counts``, assuming votes are independent given the true label."""
        prob_good = np.where((vote_patterns == BAD).any(axis=1), 0.0, 1.0)
        for _ in range(_MAX_EM_STEPS):
            model = cls(
                (prob_good @ counts + _ASSUMED_ACCURACY * _ASSUMED_DOCUMENTS)
                / (counts.sum() + _ASSUMED_DOCUMENTS),
                _estimate_accuracy(vote_patterns, GOOD, prob_good * counts),
                _estimate_accuracy(vote_patterns, BAD, (1 - prob_good) * counts),
            )
            prev_prob_good = prob_good
            prob_good = model.posterior(vote_patterns)
            if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given each vote pattern."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        return _sigmoid(
            _logit(self.good_share)
            + (vote_patterns == GOOD) @ good_vote_weights
            - (vote_patterns == BAD) @ bad_vote_weights
        )


def _estimate_accuracy(
    vote_patterns: np.ndarray, true_label: int, expected_counts: np.ndarray
) -> np.ndarray:
    n_correct = expected_counts @ (vote_patterns == true_label)
    n_incorrect = expected_counts @ (vote_patterns == -true_label)
    return (n_correct + _ASSUMED_ACCURACY * _ASSUMED_DOCUMENTS) / (
        n_correct + n_incorrect + _ASSUMED_DOCUMENTS
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with 2 ** n ``weights``, and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        *,
        sample_rows: int = 10_000,
        n_bits: int = 16,
        penalty: float = 1e-5,
    ) -> QualityClassifier:
        """Train a classifier using only the ``text`` column.

        The label model is fitted to the votes on all documents, which Spark aggregates to one count per vote
        pattern. The logistic regression is fitted to at most ``sample_rows`` distinct texts, those with the
        smallest hashes, so training is deterministic. Null text is treated as empty and other columns are ignored.
        A classifier trained on empty input accepts every text that contains words.
        """
        texts = documents.select(document_text().alias("text"))
        votes_df = texts.select(
            map_values(
                documents.sparkSession, F.col("text"), _encode_votes, "binary"
            ).alias("votes")
        )
        pattern_counts = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
        label_model = LabelModel.fit(
            _decode_votes(pattern_counts["votes"]), pattern_counts["count"].to_numpy()
        )

        sample = _featurise_sample(texts, sample_rows, n_bits)
        features = SparseFeatures(
            flatten_binary_array(sample["indexes"], np.int32).astype(np.intp),
            flatten_binary_array(sample["values"], np.float32),
            pc.binary_length(sample["indexes"]).to_numpy() // 4,
        )
        labels = label_model.posterior(_decode_votes(sample["votes"]))
        bias = _logit(label_model.good_share)
        return cls(
            label_model, _fit_weights(features, labels, bias, 1 << n_bits, penalty)
        )

    def classify(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``kept`` (whether the score is at least ``min_score``).

        Each row is scored independently and in full, without a shuffle. Text that is null or has no words scores 0.
        Existing columns with these names are overwritten; all other columns pass through unchanged.
        """
        score = self._score(documents.sparkSession)
        return documents.withColumns(
            {"quality_score": score, "kept": score >= min_score}
        )

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to the rows that :meth:`classify` marks as ``kept``, preserving the input schema."""
        return documents.filter(self._score(documents.sparkSession) >= min_score)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts, len(self.weights).bit_length() - 1)
        scores = _sigmoid(
            _logit(self.label_model.good_share) + features.times(self.weights)
        )
        return pa.array(scores * (features.lengths > 0))

    def save(self, spark: SparkSession, path: str) -> None:
        params = {**vars(self.label_model), "weights": self.weights}
        Storage(spark).write_note(
            path, {name: np.asarray(value).tolist() for name, value in params.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        params = Storage(spark).read_note(path)
        if params is None:
            raise InvalidRequestError(f"{path} holds no classifier")
        accuracies = np.array(params["accuracy_on_good"]), np.array(
            params["accuracy_on_bad"]
        )
        return cls(
            LabelModel(params["good_share"], *accuracies), np.array(params["weights"])
        )

    def _score(self, spark: SparkSession) -> Column:
        return map_values(spark, document_text(), self.score_texts, "double")


def _encode_votes(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        apply_labelling_functions(texts).ravel(),
        np.full(len(texts), len(LABELLING_FUNCTIONS)),
    )


def _decode_votes(encoded_votes: pa.ChunkedArray) -> np.ndarray:
    return flatten_binary_array(encoded_votes, np.int8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )


def _featurise_sample(texts: DataFrame, n_rows: int, n_bits: int) -> pa.Table:
    """Return votes and features for a deduplicated sample of texts. Only hashes are sorted to select the sample."""
    hashed_df = texts.withColumn("lot", F.xxhash64("text"))
    hash_cutoff = (
        hashed_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(n_rows)
        .agg(F.max("lot"))
        .first()[0]
    )

    def featurise_batches(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for batch in batches:
            batch_texts = batch["text"].combine_chunks()
            indexes, values, lengths = extract_hashed_features(batch_texts, n_bits)
            features = {
                "indexes": to_binary_array(indexes, lengths),
                "values": to_binary_array(values, lengths),
            }
            yield pa.table(
                {"lot": batch["lot"], "votes": _encode_votes(batch_texts), **features}
            )

    sample_df = hashed_df.filter(F.col("lot") <= F.lit(hash_cutoff)).distinct()
    features_df = map_batches(
        sample_df,
        featurise_batches,
        "lot long, votes binary, indexes binary, values binary",
    )
    return features_df.toArrow().sort_by("lot")


def _fit_weights(
    features: SparseFeatures,
    labels: np.ndarray,
    bias: float,
    n_weights: int,
    penalty: float,
) -> np.ndarray:
    """Minimise soft-label cross-entropy plus an L2 penalty, using SGD with Nesterov momentum on shuffled rows.

    Each of the three feature families has a norm of at most 1, which bounds the curvature and determines the
    step size.
    """
    row_offsets = np.append(0, np.cumsum(features.lengths))
    batches = []
    for start, stop in pairwise(
        np.linspace(0, len(labels), len(labels) // _ROWS_PER_STEP + 2, dtype=int)
    ):
        value_slice = slice(row_offsets[start], row_offsets[stop])
        row_slice = slice(start, stop)
        batch = SparseFeatures(
            features.indexes[value_slice],
            features.values[value_slice],
            features.lengths[row_slice],
        )
        batches.append((batch, labels[row_slice]))

    weights = lookahead_weights = np.zeros(n_weights)
    for batch, batch_labels in islice(cycle(batches), _DESCENT_STEPS):
        errors = (_sigmoid(bias + batch.times(lookahead_weights)) - batch_labels) / max(
            len(batch_labels), 1
        )
        gradient = np.bincount(
            batch.indexes, batch.values * np.repeat(errors, batch.lengths), n_weights
        )
        prev_weights = weights
        weights = lookahead_weights - (gradient + penalty * lookahead_weights) / (
            3 / 4 + penalty
        )
        lookahead_weights = weights + _MOMENTUM * (weights - prev_weights)
    return weights
