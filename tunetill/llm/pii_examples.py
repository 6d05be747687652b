"""Synthetic training data to bootstrap the PII model for corpora without annotated spans.

Each example inserts a random value of a known format into a template. No real PII is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.llm.pii_candidates import extract_digits, luhn_remainder

# Maps each format placeholder to the characters it can expand to. "!" is a Luhn check digit.
_ALPHABETS = {
    "#": "0123456789",
    "^": "23456789",
    "~": "01234",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789abcdef",
}
_NEUTRAL_CONTEXTS = (
    "{}",
    "and then {} was all",
    "It is {}.",
    "see {}, or not",
    "one\n{}\ntwo",
    "a | {} | b",
    "next to {} 120 345 678 901",
)
_NON_PII_CONTEXTS = (
    "Order {} has shipped",
    "invoice no. {}",
    "ISBN {}.",
    "serial number: {}",
    "version {} is out",
    "tracking code {}",
    "Ref: {}",
    "a total of {} EUR",
    "${} a year",
    "/items/{}/view",
)
_PII_CONTEXTS = {
    "email": ("E-mail: {}", "contact {} today", "write to {}.", "From: <{}>"),
    "ip": ("IP {} was blocked", "client address: {}", "login from {}."),
    "card": (
        "Card: {}",
        "my credit card is {}.",
        "paid by Visa {} today",
        "tarjeta {}",
    ),
    "phone": ("Tel. {}", "call me on {} now", "Phone: {}.", "mobile {}", "Telefon {}"),
    "national_id": ("SSN: {}", "social security number {}.", "taxpayer no. {} is due"),
}
# Unambiguous formats are always PII, ambiguous ones only in a PII context, and non-PII ones never.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "?????.????@??????.com",
        "????##@????#.???.org",
        "????? [at] ????? [dot] net",
        "????(at)??????(dot)de",
        "?????? at ????? dot com",
        "???? @ ?????.org",
    ),
    "ip": (
        "1##.^#.#.2~#",
        "^#.1##.1##.^#",
        "2***:****:***:****:****:**:****:***",
        "2***:***::***",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
    ),
    "phone": (
        "(^##) ^##-####",
        "^##-^##-####",
        "^##.^##.####",
        "+1 (###) ^##-####",
        "+^# ## #### ####",
        "0^ ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
}
_AMBIGUOUS_FORMATS = {
    "card": (
        "################",
        "#### #### #### ####",
        "37############!",
        "4###########!",
    ),
    "phone": ("^##-####", "^#########", "0^# #######", "0^## ### ####"),
    "national_id": ("#########", "### ## ####"),
}
_NON_PII_FORMATS = (
    "20~#-0^-1#",
    "1#.0^.19##",
    "19##-20~#",
    "19## 19## 20~#",
    "1#:~#:~#",
    "^ ### ###",
    "^#.###.###",
    "^.#######",
    "^######",
    "^#######",
    "1############",
    "^###################",
    "978-#-###-#####-#",
    "#.#.^###.###",
    "9##.###.##.###",
    "## ## ### # ##",
    "# # # # # # # # # # # # # # # # # # # #",
    "### #### ## ### #### ### ## #### ### ####",
    "########################################",
    "????@^x.png",
    "?????@#.#.#",
    "???? @?????",
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` (text, spans) rows, where ``spans`` marks the PII in ``text``."""
    specs = [(None, _NON_PII_FORMATS, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS)]
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        specs.append((kind, formats, _NEUTRAL_CONTEXTS + _PII_CONTEXTS[kind]))
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        specs.append((kind, formats, _PII_CONTEXTS[kind]))
        specs.append((None, formats, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS))

    def sample_index(size: Column | int, *salts: Column | str) -> Column:
        return F.pmod(F.hash("id", F.lit(seed), *map(F.lit, salts)), F.lit(size))

    def sample_element(choices: Column, name: str) -> Column:
        return choices[sample_index(F.size(choices), name)].alias(name)

    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = [
            F.when(
                char == key,
                F.substring(
                    F.lit(alphabet), sample_index(len(alphabet), position) + 1, 1
                ),
            )
            for key, alphabet in _ALPHABETS.items()
        ]
        return F.coalesce(*replacements, char)

    def build_spec_struct(
        kind: str | None, formats: tuple[str, ...], sentences: tuple[str, ...]
    ) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.lit(list(formats)).alias("formats"),
            F.lit(list(sentences)).alias("sentences"),
        )

    spec_array = F.array(*[build_spec_struct(*spec) for spec in specs])
    sampled_specs_df = spark.range(num_examples).select(
        "id", sample_element(spec_array, "recipe")
    )
    format_chars = F.split(sample_element(F.col("recipe.formats"), "format"), "")
    drafts_df = sampled_specs_df.select(
        "recipe.kind",
        sample_element(F.col("recipe.sentences"), "sentence"),
        F.array_join(F.transform(format_chars, fill_placeholder), "").alias("draft"),
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("draft")), F.lit("0")))
    ) % 10
    value = F.replace("draft", F.lit("!"), check_digit.cast("string"))
    start = F.instr("sentence", "{}") - 1
    span = F.struct(
        start.alias("start"), (start + F.length("draft")).alias("end"), "kind"
    )
    return drafts_df.select(
        F.replace("sentence", F.lit("{}"), value).alias("text"),
        F.filter(F.array(span), lambda candidate: candidate["kind"].isNotNull()).alias(
            "spans"
        ),
    )
