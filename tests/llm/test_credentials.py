# All credentials in this file are fake test values.

import hashlib
import random
import re

import pytest

from tests.llm.support import assert_runs_in_the_jvm, documents, write_corpus
from tests.support import to_multiset, get_physical_plan
from tunetill.llm import joins
from tunetill.llm.credentials import find_secrets, redact_secrets
from tunetill.llm.queries import secret_report
from tunetill.session import settings

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0Value/MadeUp1Value+MadeUp2Value99"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
LINKING_CASES = {
    "a weak secret alone": (f"it was {FAKE_SECRET_KEY}", []),
    "an identifier and an endpoint are no complements": (
        "user=kim host=db.example.test",
        [],
    ),
    "two secrets are no complements": (f"pwd=abc {FAKE_SECRET_KEY}", []),
    "a key id makes its secret visible": (
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET_KEY}",
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_SECRET_KEY)],
    ),
    "three weak parts": (
        "host=db.example.test:5432\nuser=kim\npwd=abc",
        [
            ("host", "host=db.example.test:5432"),
            ("account", "user=kim"),
            ("passcode", "pwd=abc"),
        ],
    ),
    "a strong secret makes its endpoint visible": (
        f"🙂 https://api.example.test/v1 {FAKE_HEX_TOKEN}",
        [("url", "https://api.example.test"), ("hex", FAKE_HEX_TOKEN)],
    ),
    "a password inside an address": (
        "see ftp://kim:abc@example.test.",
        [("url", "ftp://kim:abc@example.test"), ("userinfo", "kim:abc")],
    ),
    "a blank line ends the scope": ("user=kim\n \npwd=abc", []),
    "a section ends the scope": ("user=kim\n[other]\npwd=abc", []),
    "just within reach": (
        "user=kim" + " " * 200 + "pwd=abc",
        [("account", "user=kim"), ("passcode", "pwd=abc")],
    ),
    "just out of reach": ("user=kim" + " " * 201 + "pwd=abc", []),
}


@pytest.fixture(scope="module")
def linked(spark):
    texts = [text for text, _ in LINKING_CASES.values()]
    findings_df = find_secrets(documents(spark, enumerate(texts)))
    assert_runs_in_the_jvm(findings_df)
    return {texts[doc_id]: findings for doc_id, findings in findings_df.collect()}


@pytest.mark.parametrize("case", LINKING_CASES)
def test_weak_matches_require_complementary_credential_part(linked, case):
    text, expected = LINKING_CASES[case]
    assert [
        (span.kind, text[span.start : span.end]) for span in linked[text]
    ] == expected


def test_strong_findings_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
    ]
    fragments += [
        "é🙂",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "abc",
        "x.y-z",
        "token=",
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        "a" * 23,
        "a" * 24,
        FAKE_ACCESS_KEY[:-1],
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    report = secret_report(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in report) == list(range(len(texts)))
    for row in report:
        expected_findings = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in filter(is_valid, re.finditer(pattern, texts[row.doc_id] or ""))
        )
        labels = [label for _, _, label in expected_findings]
        counts = [
            sum(label.startswith(kind) for label in labels)
            for kind in REFERENCE_PATTERNS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))


def test_links_all_findings_in_very_long_scope(spark):
    text = "user=kim pwd=abc " * 10_000 + "z" * 200_000 + f" {FAKE_ACCESS_KEY}"
    (row,) = find_secrets(documents(spark, [(1, text)])).collect()
    assert len(row.findings) == 20_001
    assert row.findings[-1].end == len(text)


def test_text_without_findings_is_unchanged_with_ansi_mode_off(spark):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert redact_secrets(documents(spark, [(1, "plain")])).first().text == "plain"


def test_redaction_handles_edge_case_rows_independently_and_removes_all_secrets(spark):
    rows = [(1, "user=kim"), (1, "pwd=abc"), (2, None), (3, "")]
    rows += [(None, f'a token = "{FAKE_HEX_TOKEN}" b')] * 2
    docs = documents(spark, rows)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, rows[:4] + [(None, 'a [SECRET]" b')] * 2)
    )
    assert [row.findings for row in find_secrets(redacted_df).collect()] == [[]] * len(
        rows
    )


def test_redacts_skewed_input_with_salted_join_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    docs = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "if(id % 2 = 0, 'user=kim pwd=abc', 'pwd=abc') AS text",
        "map('serial', id) AS headers",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        redacted_df = redact_secrets(docs)
        assert all(
            "_salt" in get_physical_plan(df) for df in (redacted_df, find_secrets(docs))
        )
        assert to_multiset(redacted_df.select("text")) == {
            ("[SECRET] [SECRET]",): 3000,
            ("pwd=abc",): 3000,
        }


def test_empty_table_has_no_findings(spark):
    assert find_secrets(documents(spark, [])).collect() == []
