"""PII detection: permissive regexes find candidate spans and boosted trees decide which to redact.

Detection is one SQL expression per row. It needs no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm import boosting
from tunetill.llm.pii_candidates import (
    KINDS,
    find_candidates,
    find_certain_matches,
    features,
    prefilter_text,
)
from tunetill.llm.spans import let, drop_nested_spans, redact_spans

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with probability calibration and a decision threshold for each PII kind."""

    trees: list[boosting.ObliviousTree]
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its kind."""
        margin = let(
            features(candidate),
            lambda feature_vector: boosting.margin_column(self.trees, feature_vector),
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.offset)))

    def accepts(self, span: Column) -> Column:
        """Return whether a span's ``probability`` meets the threshold for its kind."""
        cases = [
            F.when(span["kind"] == kind, threshold)
            for kind, threshold in self.thresholds.items()
        ]
        return span["probability"] >= F.coalesce(*cases)


def fit_pii_model(
    examples: DataFrame, max_candidates: int = 20_000, recall_weight: float = 1.0
) -> PiiModel:
    """Fit a model on ``examples`` with ``text`` and ground-truth ``spans`` of (start, end, kind).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates``,
    sampled by hash, are collected for fitting. Candidates from a quarter of the texts are held out
    to calibrate the probabilities and to pick the threshold with the best F-beta score for each
    kind, where recall is weighted ``recall_weight`` times as much as precision.
    """

    def to_span_key(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    candidate = F.col("candidate")
    candidates = examples.select(
        F.xxhash64("text").alias("draw"),
        F.transform("spans", to_span_key).alias("truth"),
        F.explode(find_candidates(F.col("text"))).alias("candidate"),
    )
    labelled = candidates.select(
        "draw",
        "candidate.kind",
        features(candidate).alias("features"),
        F.array_contains("truth", to_span_key(candidate))
        .eqNullSafe(True)
        .alias("label"),
    )
    sample = labelled.orderBy(*labelled.columns).take(max_candidates)
    is_holdout = np.array([row.draw % _CALIBRATION_FOLDS == 0 for row in sample])
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "The examples have too few candidates to fit and calibrate a model"
        )
    _, kinds, feature_matrix, labels = map(np.array, zip(*sample))

    trees = boosting.fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    kinds, labels = kinds[is_holdout], labels[is_holdout]
    margins = boosting.predict_margin(trees, feature_matrix[is_holdout])
    slope, offset = boosting.fit_calibration(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + offset)
    thresholds = {
        kind: _find_best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, offset, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``findings``, the (start, end, kind, probability, certain) PII spans in ``text``.

    Well-formed values are always reported and marked ``certain``. The model adds candidates that
    meet their threshold and are not nested in another finding.

    Each text is scanned independently and in full, so duplicates get identical findings and ids
    are ignored. Null and empty texts have no findings. An existing ``findings`` column is replaced.
    """
    return docs.withColumn("findings", _detect_spans(F.col("text"), model))


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls are preserved."""

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    return docs.withColumn(
        "text",
        redact_spans(
            F.col("text"), _detect_spans(F.col("text"), model), build_placeholder
        ),
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    def build_finding(match: Column, certain: bool) -> Column:
        probability = F.lit(1.0) if certain else model.probability(match)
        score_fields = [
            probability.alias("probability"),
            F.lit(certain).alias("certain"),
        ]
        return F.struct(match["start"], match["end"], match["kind"], *score_fields)

    def scan_text(text: Column) -> Column:
        scored = F.transform(
            find_candidates(text), lambda match: build_finding(match, certain=False)
        )
        ranked_spans = F.array_sort(
            F.filter(scored, model.accepts),
            lambda a, b: F.signum(b["probability"] - a["probability"]).cast("int"),
        )
        return let(
            F.transform(
                find_certain_matches(text),
                lambda match: build_finding(match, certain=True),
            ),
            lambda certain_spans: F.concat(
                certain_spans, _get_additional_spans(certain_spans, ranked_spans)
            ),
        )

    return F.sort_array(let(prefilter_text(text), scan_text))


def _get_additional_spans(certain_spans: Column, accepted_spans: Column) -> Column:
    return F.filter(
        drop_nested_spans(F.concat(certain_spans, accepted_spans)),
        lambda span: ~span["certain"],
    )


def _find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score, breaking ties by closeness to 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        denominator = predictions.sum() + recall_weight**2 * labels.sum()
        return (predictions & labels).sum() / max(denominator, 1), -abs(threshold - 0.5)

    return max((step / 20 for step in range(1, 20)), key=score_threshold)
