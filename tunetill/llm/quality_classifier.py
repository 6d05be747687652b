"""Quality classification by regularised quadratic discriminant analysis (QDA) of text features.

Each class is modelled as a Gaussian over transformed statistics of the whole text. High-quality
text forms one tight cluster, while low-quality text deviates from it in many directions. Per-class
covariances capture this, whereas a linear decision boundary cannot.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm.boosting import sigmoid
from tunetill.llm.memory import use_small_batches
from tunetill.llm.words import null_to_empty
from tunetill.sources.scratch import materialize

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, sentence
# punctuation, emphasis marks, symbols, and table or markup characters.
_BYTE_CLASSES = [
    list(chars)
    for chars in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b".,;:",
        b"!?",
        b"#*$%&~^",
        b"|<>{}\\",
    )
]
FEATURE_COUNT = len(_BYTE_CLASSES) + 8
# Keeps the covariance matrix invertible even if all examples of a class are identical.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior, with a precomputed covariance factorisation."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Build a density using the Cholesky factor, whose diagonal gives the determinant."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance for each row."""
        whitened = (features - self.mean) @ self.inverse_cholesky.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier holding the class densities for label 0 (bad) and label 1 (good)."""

    bad: ClassDensity
    good: ClassDensity

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        return sigmoid(self.good.log_density(features) - self.bad.log_density(features))

    def score(self, features: Column) -> Column:
        """Apply :meth:`probabilities` to a column produced by :func:`text_features`."""

        @F.arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(batch)))

        return quality_score(features)


def classify_quality(
    docs: DataFrame, labels: DataFrame, **regularisation: float
) -> DataFrame:
    """Fit a model to ``labels`` and return (doc_id, score, predicted) for each row of ``docs``.

    Scores depend only on the text, and null text is treated as empty. Every row is scored,
    including duplicates and rows with a null id. A score of exactly 0.5 predicts 1. Other columns
    are ignored. See :func:`fit_quality_model` for label handling and ``regularisation`` options.
    """
    features_df = materialize(_featurise_docs(docs), "text_features")
    model = fit_quality_model(features_df, labels, **regularisation)
    scored_df = features_df.select(
        "doc_id", model.score(F.col("features")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **regularisation: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`classify_quality` predicts 1.

    The text is scanned twice, once to fit and once to filter, and is never shuffled.
    """
    model = fit_quality_model(_featurise_docs(docs), labels, **regularisation)
    return docs.filter(model.score(text_features("text")) >= 0.5)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model to all (doc_id, features) rows that have a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance using weight ``pooling``, then
    shrunk towards its own diagonal by ``shrinkage`` (based on Friedman, 1989). Only one moment
    matrix per class is collected to the driver.

    Labels are deduplicated, and an id with both labels counts in both classes. If either class has
    no examples, every score is the smoothed prior of label 1, which is 0.5 if both are empty.
    """
    valid_labels_df = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    moments = _compute_class_moments(
        features_df.join(valid_labels_df, "doc_id").select("quality", "features")
    )
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        uniform_params = np.zeros(FEATURE_COUNT), np.zeros(
            (FEATURE_COUNT, FEATURE_COUNT)
        )
        return QualityModel(
            *[ClassDensity(*uniform_params, np.log(prior)) for prior in priors]
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    densities = []
    for mean, class_cov, prior in zip(means, covariances, priors):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(blended_cov) + _MIN_VARIANCE)
        densities.append(
            ClassDensity.of(mean, (1 - shrinkage) * blended_cov + diagonal, prior)
        )
    return QualityModel(*densities)


def text_features(text: Column | str) -> Column:
    """Apply :func:`compute_text_features` to each text and return an array column."""

    @F.arrow_udf("array<double>")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_features(text.as_py()) for text in batch],
            pa.list_(pa.float64()),
        )

    return extract_features(null_to_empty(text).cast("binary"))


def compute_text_features(text: bytes) -> np.ndarray:
    """Compute the feature vector of a text.

    Sizes get a log transform and ratios an arcsine square root, to make them closer to Gaussian.
    """
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    word_bytes = max(sum(map(len, words)), 1)
    sizes = [len(words), word_bytes / word_count, len(words) / line_count]
    ratios = [
        *[histogram[byte_class].sum() / word_bytes for byte_class in _BYTE_CLASSES],
        1 / word_count,
        len(frequencies) / word_count,
        max(frequencies.values(), default=0) / word_count,
        1 - (1 + len(set(zip(words, words[1:])))) / word_count,
        (len(lines) - len(set(lines))) / line_count,
    ]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


def _featurise_docs(docs: DataFrame) -> DataFrame:
    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", text_features("text").alias("features"))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, FEATURE_COUNT)


def _compute_class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class to get counts, sums and cross-products."""
    shape = (2, FEATURE_COUNT + 1, FEATURE_COUNT + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["features"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["quality"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    moments = np.zeros(shape)
    partial_sums_df = training_df.mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    for flat_index, total in partial_sums_df.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = total
    return moments
