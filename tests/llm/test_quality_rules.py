import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_runs_in_the_jvm,
    documents,
    junk,
    prose,
    split_words,
)
from tests.support import make_df
from tunetill.llm.corpus import read_corpus_table
from tunetill.llm.quality_rules import (
    BAD,
    fit_label_model,
    evaluate_quality,
    text_statistics,
)
from tunetill.llm.queries import rule_verdicts


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "A ",
        "🙂 ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\u00a0",
        "#",
        "<|>",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=size % 60)) for size in range(400)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "a b",
        "x\n\n \n \nx\nx ",
        "go on " * 50_000 + "now",
    ]
    stats_df = text_statistics(documents(spark, enumerate(texts)))
    assert_runs_in_the_jvm(stats_df)
    assert [row[1:6] for row in sorted(stats_df.collect())] == list(
        map(plain_statistics, texts)
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(6)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.99])
    accuracy_on_bad = np.array([0.9, 0.8, 0.6, 0.9, 0.5])
    is_good = rng.random((20_000, 1)) < 0.75
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(make_df(spark, zip(votes.tolist()), "votes array<int>"), 5)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    rng = random.Random(7)
    good_texts = [prose(rng, rng.randint(60, 400)) for _ in range(300)]
    repetitive_texts = [prose(rng, 300).replace("\n", "\nAgain.\n") for _ in range(20)]
    bad_texts = [junk(rng, rng.randint(60, 400)) for _ in range(60)]
    rows = sorted(
        evaluate_quality(
            documents(spark, enumerate(good_texts + repetitive_texts + bad_texts))
        ).collect()
    )
    assert [row.kept for row in rows] == [True] * 320 + [False] * 60
    assert all(BAD in row.votes for row in rows[300:320])


def test_clean_documents_pass_and_short_or_repetitive_ones_fail_base_rules(spark):
    rng = random.Random(8)
    half_repeated = " ".join(["a b c d e"] * 5 + [f"w{i}" for i in range(25)])
    rows = [(doc_id, prose(rng, 50)) for doc_id in range(40)]
    rows += [(None, rows[0][1]), rows[0], (50, None), (51, ""), (52, prose(rng, 49))]
    rows += [(53, half_repeated), (54, "e " + half_repeated)]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.base_failed} == {50, 51, 52, 54}
    assert {row.doc_id for row in results if not row.kept} - {53} == {50, 51, 52, 54}
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_rule_verdicts_match_unseen_labels(spark, medium_archive):
    labels_df = read_corpus_table(spark, medium_archive, "labels")
    joined_df = (
        rule_verdicts(spark, medium_archive)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row.kept == row.quality for row in joined_df.collect()]) > 0.97
