import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, make_df
from tunetill.llm.corpus import read_corpus_table
from tunetill.llm.quality_classifier import (
    FEATURE_COUNT,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
)
from tunetill.llm.queries import quality_scores

RNG = random.Random(9)
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
DOCS = [
    (doc_id, (prose if is_good else junk)(RNG, 60 + doc_id))
    for doc_id, is_good in LABELS
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, quality int"))


def test_scores_match_reference_regularized_discriminant_analysis(spark):
    rng = np.random.default_rng(10)
    samples = [
        rng.normal(0.1 * k, 1 + 0.2 * k, (150 * k, FEATURE_COUNT)) for k in (1, 2)
    ]
    features = np.concatenate(samples)
    class_sizes = [len(sample) for sample in samples]
    features_df = make_df(
        spark, enumerate(features.tolist()), "doc_id long, features array<double>"
    )
    labels_df = make_labels_df(
        spark, enumerate(np.repeat([0, 1], class_sizes).tolist())
    )
    model = fit_quality_model(features_df, labels_df, pooling=0.3, shrinkage=0.2)

    covariances = [np.cov(sample.T, bias=True) for sample in samples]
    densities = []
    for sample, class_cov in zip(samples, covariances):
        blended_cov = 0.7 * class_cov + 0.3 * np.average(
            covariances, axis=0, weights=class_sizes
        )
        shrunk_cov = 0.8 * blended_cov + 0.2 * np.diag(np.diag(blended_cov))
        centred = features - sample.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(shrunk_cov), centred
        )
        densities.append(
            (len(sample) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    assert model.probabilities(features) == pytest.approx(
        densities[1] / sum(densities), abs=2e-3
    )


def test_drops_unlabelled_low_quality_documents_and_preserves_good_ones(spark):
    filtered_df = drop_low_quality(
        documents(spark, DOCS), make_labels_df(spark, LABELS[::3])
    )
    assert to_multiset(filtered_df) == to_multiset(
        documents(spark, [row for row in DOCS if row[0] % 4])
    )


def test_held_out_accuracy(spark, medium_archive):
    labels_df = read_corpus_table(spark, medium_archive, "labels")
    rows = (
        quality_scores(spark, medium_archive)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.97


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    held_out_ids = {
        doc_id for doc_id, _ in LABELS if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }

    def compute_scores(flip):
        labels = [
            (doc_id, is_good ^ (flip and doc_id in held_out_ids))
            for doc_id, is_good in LABELS
        ]
        docs = [
            (doc_id, text, f"lang{flip}", f"source{doc_id * flip}")
            for doc_id, text in DOCS
        ]
        corpus = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return sorted(quality_scores(spark, corpus).collect())

    baseline = compute_scores(False)
    flipped = compute_scores(True)
    assert {row.doc_id for row in baseline if row.held_out} == held_out_ids
    assert [row.score for row in flipped] == pytest.approx(
        [row.score for row in baseline]
    )


def test_handles_edge_case_documents_and_labels(spark):
    edge_cases = [
        (500, None),
        (501, ""),
        (None, DOCS[1][1]),
        DOCS[1],
        (502, prose(RNG, 100_000)),
    ]
    labels = LABELS + LABELS[:9] + [(None, 1), (500, None), (501, 7), (2, 0), (9999, 1)]
    rows = classify_quality(
        documents(spark, DOCS + edge_cases), make_labels_df(spark, labels)
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(DOCS + edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert scores[500] == pytest.approx(scores[501]) and scores[None] == pytest.approx(
        scores[1]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    rows = classify_quality(
        documents(spark, DOCS[:3]), make_labels_df(spark, labels)
    ).collect()
    assert [row[1:] for row in rows] == [(pytest.approx(score), int(score >= 0.5))] * 3
