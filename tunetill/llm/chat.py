"""Format chat transcripts for fine-tuning, with round-trip validation against the template grammar.

    transcript = turn*
    turn       = opening role "\\n" body closing

Roles and bodies must not contain control strings. Each turn is rendered, parsed back and compared
with its source. On a mismatch, the escape level is raised until the two are identical.
Escapes are numeric character references: ``</s>`` becomes ``&#60;/s>``.
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm.spans import let, exclusive_scan, extract_span_texts
from tunetill.llm.words import null_to_empty

# What each level escapes: nothing, the control strings, or every character that could start one.
ESCAPE_LEVELS = VERBATIM, CONTROL_STRINGS, ALL_SPECIALS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other reserved strings that a tokenizer treats as special tokens."""

    opening: str = "<s>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;\d\n][^&\n]*", token) for token in self.controls
        ):
            raise ValueError(
                "A control string must not resemble an escape or hold a line end"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in content."""
        return (self.opening, self.closing, *self.reserved)

    def render(self, turn: Column) -> Column:
        """Render a (role, text) struct between the delimiters, without escaping it."""
        opening = F.lit(self.opening)
        closing = F.lit(self.closing)
        return F.concat(opening, turn["role"], F.lit("\n"), turn["text"], closing)

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into unescaped (role, text) structs, with null for malformed turns."""
        pattern = (
            rf"(?s)\A{re.escape(self.opening)}([^\n]*+\n.*){re.escape(self.closing)}\z"
        )

        def parse_turn(content: Column) -> Column:
            has_control = reduce(
                operator.or_, [content.contains(token) for token in self.controls]
            )
            newline_pos = F.instr(content, "\n")
            role = self.unescape(F.left(content, newline_pos - 1)).alias("role")
            text = self.unescape(F.substr(content, newline_pos + 1)).alias("text")
            return F.when((newline_pos > 0) & ~has_control, F.struct(role, text))

        parts = F.split(transcript, f"(?={re.escape(self.opening)})")
        return F.transform(
            parts, lambda part: let(F.regexp_extract(part, pattern, 1), parse_turn)
        )

    def escape(self, turn: Column, level: int) -> Column:
        """Escape a turn at one of the ``ESCAPE_LEVELS`` and return (role, text, level)."""
        text_targets = [(), self.controls, ("&", *self._initials)][level]
        role_targets = (*text_targets, "\n") if text_targets else ()

        def escape_field(name: str, targets: tuple[str, ...]) -> Column:
            escapes = [
                (target, _to_char_reference(target[0]) + target[1:])
                for target in targets
            ]
            return _replace_all(turn[name], escapes).alias(name)

        return F.struct(
            escape_field("role", role_targets),
            escape_field("text", text_targets),
            F.lit(level).alias("level"),
        )

    def unescape(self, text: Column) -> Column:
        """Unescape text that was escaped at any level."""
        return _replace_all(
            text,
            [(_to_char_reference(char), char) for char in (*self._initials, "\n", "&")],
        )

    @property
    def _initials(self) -> list[str]:
        return sorted({token[0] for token in self.controls})


DEFAULT_TEMPLATE = ChatTemplate()
CHATML = ChatTemplate("<|im_start|>", "<|im_end|>", ("<|endoftext|>",))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, formatted, loss_spans, n_escaped).

    ``loss_spans`` holds the (start, end) offsets in ``formatted`` of each ``loss_role`` text, and
    ``n_escaped`` counts the turns that needed escaping. Turns are validated before the shuffle, so
    the task for a conversation only concatenates them. ``turns_per_part`` splits conversations by
    turn number into standalone transcripts; if it is unset, ``part`` is 0.

    Turns are ordered by number with nulls last, then by escaped role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, and invalid UTF-8 is replaced with U+FFFD. Other
    columns are ignored.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    source = F.struct(
        *[
            F.make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        ]
    )
    validated = turns.select(
        "conv_id",
        part.alias("part"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        let(source, lambda turn: _escape_minimally(template, turn)).alias("safe"),
    )
    grouped = validated.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("unnumbered", "turn", "safe")))[
            "safe"
        ].alias("turns")
    )
    escaped = F.filter("turns.level", lambda level: level != VERBATIM)
    return grouped.select(
        "conv_id",
        "part",
        F.array_join(F.transform("turns", template.render), "").alias("formatted"),
        _compute_loss_spans(F.col("turns"), template, loss_role).alias("loss_spans"),
        F.size(escaped).cast("long").alias("n_escaped"),
    )


def transcript_digests(
    transcripts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each row of :func:`format_conversations` output and return its sizes and digests.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. The
    ``loss_`` columns describe the unescaped text selected by the loss mask.
    """
    loss_texts = extract_span_texts(F.col("formatted"), F.col("loss_spans"))
    parsed = transcripts.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": F.array_join(F.transform(loss_texts, template.unescape), ""),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def _escape_minimally(template: ChatTemplate, turn: Column) -> Column:
    """Escape a turn at the lowest level at which it round-trips through render and parse."""

    def check_round_trip(escaped: Column) -> Column:
        return F.when(
            template.parse(template.render(escaped)) == F.array(turn), escaped
        )

    attempts = [
        let(template.escape(turn, level), check_round_trip) for level in ESCAPE_LEVELS
    ]
    failure = F.raise_error(
        "The template's marks are ambiguous: a turn does not parse back"
    )
    return F.coalesce(*attempts, failure)


def _compute_loss_spans(
    turns: Column, template: ChatTemplate, loss_role: str
) -> Column:
    def to_loss_span(turn: Column, offset: Column) -> Column:
        start = offset + len(template.opening) + F.length(turn["role"]) + 1
        span = F.struct(
            start.alias("start"), (start + F.length(turn["text"])).alias("end")
        )
        return F.when(template.unescape(turn["role"]) == loss_role, span)

    offsets = exclusive_scan(
        F.transform(turns, lambda turn: F.length(template.render(turn)))
    )
    return F.filter(
        F.zip_with(turns, offsets, to_loss_span), lambda span: span.isNotNull()
    )


def _to_char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
