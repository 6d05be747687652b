import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    junk,
    prose,
    split_words,
    with_conflicting_columns,
    write_corpus,
)
from tunetill.llm.corpus import read_corpus_table
from tunetill.sources.scratch import materialize

# Fake credential used only for testing.
FAKE_SECRET_TEXT = "password: madeup-value"


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output for a corpus with one test case per stage."""
    rng = random.Random(23)
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    docs = [
        (
            doc_id,
            (prose if is_good else junk)(rng, rng.randint(60, 900)),
            "en",
            f"s{doc_id % 3}",
        )
        for doc_id, is_good in labels
    ]
    docs += [(300, *docs[1][1:]), (301, docs[2][1] + " More.", None, None), docs[3]]
    docs += [
        (302, f"{prose(rng, 300)} {FAKE_SECRET_TEXT}", "en", None),
        (None, prose(rng, 200)),
    ]
    docs += [(303, None), (304, ""), (305, prose(rng, 2500), "en", None)]
    labels += [(303, 0), (304, 0)]
    corpus = write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )

    df = with_conflicting_columns(read_corpus_table(spark, corpus, "documents"))
    rows_by_stage = {"input": df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, corpus), name)
        rows_by_stage[name] = df.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(outputs):
    *document_outputs, _ = outputs.values()
    assert len({tuple(rows[0].asDict()) for rows in document_outputs}) == 1


def test_classifier_drops_only_low_quality_documents(outputs):
    dropped_ids = ids(outputs["input"]) - ids(outputs["quality_classifier"])
    assert set(dropped_ids) == {*range(0, 300, 5), 303, 304}


def test_deduplication_drops_only_exact_and_near_duplicates(outputs):
    dropped_ids = ids(outputs["quality_classifier"]) - ids(outputs["near_duplicates"])
    assert dropped_ids == {3: 1, 300: 1, 301: 1}


def test_secret_scan_redacts_only_the_secret(outputs):
    before = {row.doc_id: row.text for row in outputs["near_duplicates"]}
    after = {row.doc_id: row.text for row in outputs["secret_scan"]}
    assert after == before | {302: before[302].replace(FAKE_SECRET_TEXT, "[SECRET]")}
    assert all(row.n_chars == len(row.text) for row in outputs["secret_scan"])


def test_source_mixing_matches_source_weights(outputs):
    word_counts = Counter()
    for row in outputs["source_mixing"]:
        word_counts[row.source] += len(split_words(row.text))
    assert [
        word_counts[name] / word_counts["s0"] for name in ("s1", "s2")
    ] == pytest.approx([2, 3], abs=0.001)
    assert ids(outputs["source_mixing"])[302] == 3


def test_packing_includes_every_row_from_source_mixing(outputs):
    assert ids(row for row in outputs["packing"] if row.start == 0) == ids(
        outputs["source_mixing"]
    )
    assert all(row.batch_id is not None for row in outputs["packing"])
