# All PII in this file is synthetic test data.

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_runs_in_the_jvm, documents, write_corpus
from tests.support import to_multiset, make_df, get_physical_plan
from tunetill.llm import boosting
from tunetill.llm.pii import find_personal_data, fit_pii_model, redact_personal_data
from tunetill.llm.pii_examples import generate_synthetic_examples
from tunetill.llm.queries import personal_data_report


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    reversed_digits = digits(text)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}
REDACTION_CASES = {
    "Reach kim [at] example [dot] org soon": "Reach [EMAIL] soon",
    "🙂 kim@example.org, 10.1.2.3": "🙂 [EMAIL], [IP]",
    "Our desk is on (202) 555-0143 until six": "Our desk is on [PHONE] until six",
    "Please call 555-0143 after lunch": "Please call [PHONE] after lunch",
    "Your order 555-0143 has left": "Your order 555-0143 has left",
    "My card number is 4111 1111 1111 1112": "My card number is [CARD]",
    "The crate says 4111111111111112 twice": "The crate says 4111111111111112 twice",
    "The crate says 4111111111111111 twice": "The crate says [CARD] twice",
    "Filed under 987-65-4320 by hand": "Filed under [NATIONAL_ID] by hand",
    "On 2024-03-12 at 10:30:15 it was 1.250.000": "On 2024-03-12 at 10:30:15 it was 1.250.000",
    "Use logo@2x for sharp screens": "Use logo@2x for sharp screens",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_redacts_pii_based_on_format_and_context(spark, model):
    redacted_df = redact_personal_data(
        documents(spark, enumerate(REDACTION_CASES)), model
    )
    assert_runs_in_the_jvm(redacted_df)
    assert "Exchange" not in get_physical_plan(redacted_df)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        REDACTION_CASES.values()
    )


def test_detects_pii_in_unseen_examples_with_calibrated_probabilities(spark, model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 3000, seed=99), model
    ).collect()
    detections = [
        (span.probability, span[:3] in row.spans, span.certain)
        for row in rows
        for span in row.findings
    ]
    assert sum(is_correct for _, is_correct, _ in detections) > 0.95 * sum(
        len(row.spans) for row in rows
    )
    mean_probability, precision = np.mean(
        [span[:2] for span in detections if not span[2]], axis=0
    )
    assert precision > 0.95
    assert mean_probability == pytest.approx(precision, abs=0.03)


def test_rule_based_findings_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "kim",
        "@",
        "ex.org",
        ".",
        " ",
        "-",
        "_",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
    ]
    fragments += [
        "é🙂",
        "\n",
        "1.2.",
        "4111111111111111",
        "4111 1111 ",
        "+1 (202) 555-0143",
        "a@b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.0000255",
        "1.2.3.4.5.6.7.8",
        "1.2.3." + "9" * 30,
    ]
    report_df = personal_data_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        labels = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        counts = [
            sum(label.startswith(kind) for label in labels)
            for kind in REFERENCE_PATTERNS
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))


def test_handles_null_empty_duplicate_and_very_long_documents(spark, model):
    long_prefix = " x ".join(["a" * 200_000, "1 " * 50_000, "9" * 50_000, ""])
    rows = [
        (1, None),
        (2, ""),
        *[(None, "a@b.org")] * 2,
        (3, long_prefix + "a@b" + ".c" * 9000),
    ]
    expected = [
        (1, None),
        (2, ""),
        *[(None, "[EMAIL]")] * 2,
        (3, long_prefix + "[EMAIL]"),
    ]
    redacted_df = redact_personal_data(documents(spark, rows), model)
    assert to_multiset(redacted_df) == to_multiset(documents(spark, expected))
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_fit_raises_on_too_few_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_pii_model(generate_synthetic_examples(spark, 0))


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features[:400], labels[:400], count=20, depth=3)
    margins = boosting.predict_margin(trees, features[400:])
    assert ((margins > 0) == labels[400:]).all()
    features_df = make_df(spark, zip(features[400:].tolist()), "features array<double>")
    sql_margins = features_df.select(
        boosting.margin_column(trees, F.col("features"))
    ).collect()
    assert np.ravel(sql_margins) == pytest.approx(margins)


def test_calibration_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < boosting.sigmoid(0.5 * margins - 1)
    assert boosting.fit_calibration(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.07
    )
