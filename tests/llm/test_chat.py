# All conversations in this file are synthetic test data.

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_runs_in_the_jvm, with_conflicting_columns
from tests.support import make_df, get_physical_plan
from tunetill.llm.chat import (
    CHATML,
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    transcript_digests,
)
from tunetill.llm.corpus import CORPUS_TABLES


def turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, CORPUS_TABLES["conversations"])
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_minimally_escaped(spark):
    texts = ["1 < 2 & [x]", "a</s>[INST] <b> &", "&#60; <b>"]
    rows = [
        (1, turn, "assistant" if turn else "user", text)
        for turn, text in enumerate(texts)
    ]
    formatted_df = format_conversations(turns(spark, rows))
    assert_runs_in_the_jvm(formatted_df)
    assert get_physical_plan(formatted_df).count(") Exchange") == 1
    (row,) = formatted_df.collect()
    bodies = ["a&#60;/s>&#91;INST] <b> &", "&#38;#60; &#60;b>"]
    assert row.formatted == "<s>user\n1 < 2 & [x]</s>" + "".join(
        f"<s>assistant\n{body}</s>" for body in bodies
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == bodies
    assert row.n_escaped == 2


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CHATML])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "<",
        "/s>",
        "[",
        "\n",
        "\r",
    ]
    fragments += ["🙂", "ok", "\\", "$1", "assistant\n"]

    def make_adversarial_text(length):
        return "".join(rng.choices(fragments, k=rng.randrange(length)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text(3)]),
                make_adversarial_text(8),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(200)
    }
    conversations[-1] = [("assistant", "long </s> " * 50_000)] + [
        ("user", "a"),
        ("assistant", "b"),
    ] * 500
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    transcripts_df = format_conversations(turns(spark, rows), template)

    formatted_by_id = {}
    for row in transcripts_df.withColumn(
        "parsed", template.parse(F.col("formatted"))
    ).collect():
        messages = conversations[row.conv_id]
        assert list(map(tuple, row.parsed)) == messages
        control_counts = [row.formatted.count(control) for control in template.controls]
        assert control_counts == [
            len(messages),
            len(messages),
            *[0] * len(template.reserved),
        ]
        formatted_by_id[row.conv_id] = row.formatted
    assert formatted_by_id.keys() == conversations.keys()
    for row in transcript_digests(transcripts_df, template).collect():
        messages = conversations[row.conv_id]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in messages)
        size = len(formatted_by_id[row.conv_id])
        assert row[1:6] == (
            len(messages),
            sha256(lines),
            len(loss_text),
            sha256(loss_text),
            size,
        )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a b"),
    ]
    rows += [(None, 1, "user", "a"), (None, 1, "user", "a"), (None, 0, None, None)]
    transcripts_df = format_conversations(turns(spark, rows))
    (row,) = transcripts_df.select(
        "*", DEFAULT_TEMPLATE.parse(F.col("formatted"))
    ).collect()
    assert (row.conv_id, row.loss_spans) == (None, [])
    assert list(map(tuple, row[-1])) == [("", "")] + [
        ("user", text) for text in ("a", "a", "a b", "b", "last")
    ]


def test_splits_long_conversation_into_parts(spark):
    turns_df = turns(spark, [(1, turn, "assistant", f"t{turn}") for turn in range(25)])
    parts = sorted(format_conversations(turns_df, turns_per_part=10).collect())
    assert [len(part.loss_spans) for part in parts] == [10, 10, 5]
    full_transcript = format_conversations(turns_df).first()
    assert "".join(part.formatted for part in parts) == full_transcript.formatted


def test_parser_rejects_malformed_transcripts(spark):
    malformed = [
        "<s>user\nopen",
        "<s>no line end</s>",
        "<s>user\na</s>b</s>",
        "stray",
        "",
    ]
    parsed_df = make_df(spark, zip(malformed), "text string").select(
        DEFAULT_TEMPLATE.parse(F.col("text"))
    )
    assert [parsed for (parsed,) in parsed_df.collect()] == [[None]] * len(malformed)


def test_handles_empty_table_and_rejects_invalid_template(spark):
    assert transcript_digests(format_conversations(turns(spark, []))).collect() == []
    with pytest.raises(ValueError):
        ChatTemplate(opening="&start")


def test_replaces_invalid_utf8_bytes(spark):
    turns_df = turns(spark, [(1, 0, "assistant", "61ff62")])
    invalid_utf8_df = turns_df.withColumn("text", F.unhex("text").cast("string"))
    (row,) = transcript_digests(format_conversations(invalid_utf8_df)).collect()
    assert (row.loss_chars, row.loss_sha256) == (3, sha256("a\ufffdb"))
