"""Regex matching for definite and candidate PII spans, and features for scoring the candidates.

Quantifiers are possessive and matches begin only at the start of a character run, so very long
runs are matched in linear time without growing the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetill.llm.spans import find_matches

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id")

_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
_AT_PATTERN = (
    rf"\x20?(?:@|\[at\]|\(at\))\x20?|\x20at\x20(?={_DOMAIN_LABEL_PATTERN}\x20dot\x20)"
)
_DOT_PATTERN = r"\.|\x20?(?:\[dot\]|\(dot\))\x20?|\x20dot\x20"
_DOTTED_QUAD_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4_PATTERN = rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
# Every PII pattern in this module requires one of these, so texts without any are skipped.
_PREFILTER_PATTERN = r"[0-9@:]|at[\])]|\x20dot\x20"

# Intentionally permissive: one number may match as several kinds and with different boundaries.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"{_LOCAL_PART_PATTERN}(?:{_AT_PATTERN}){_DOMAIN_LABEL_PATTERN}(?:(?:{_DOT_PATTERN}){_DOMAIN_LABEL_PATTERN})*+",
    ),
    ("ip", _DOTTED_QUAD_PATTERN),
    ("ip", "(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4,6}){2,3}(?![0-9])"),
    ("phone", r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"),
    (
        "phone",
        r"(?<![0-9])(?:\+1\x20)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    ),
    ("national_id", r"(?<![0-9])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![0-9])"),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|from|correo|courriel",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|credit|debit|payment|karte|tarjeta|carte",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|teléfono|téléphone",
    "national_id": "ssn|social security|taxpayer|national id",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|version|build|tracking|ref|ticket|sku|total|section"
)


def prefilter_text(text: Column) -> Column:
    """Return ``text``, or an empty string if it is null or cannot match any PII pattern."""
    return F.when(text.rlike(_PREFILTER_PATTERN), text).otherwise("")


def find_certain_matches(text: Column) -> Column:
    """Find well-formed email and IPv4 addresses, card numbers and international phone numbers."""

    def is_card(match: Column) -> Column:
        digits = extract_digits(match["value"])
        return F.length(digits).between(16, 19) & (luhn_remainder(digits) == 0)

    def is_phone(match: Column) -> Column:
        return F.length(extract_digits(match["value"])).between(8, 15)

    return F.concat(
        find_matches(
            text,
            "email",
            rf"{_LOCAL_PART_PATTERN}@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
        ),
        F.filter(
            find_matches(text, "ip", _DOTTED_QUAD_PATTERN),
            lambda m: m["value"].rlike(_IPV4_PATTERN),
        ),
        F.filter(find_matches(text, "card", r"[0-9](?:[\x20-]?[0-9])++"), is_card),
        F.filter(find_matches(text, "phone", r"\+[0-9][\x20().0-9-]+[0-9]"), is_phone),
    )


def find_candidates(text: Column) -> Column:
    """Return the matches of all ``CANDIDATE_PATTERNS``. Matches may overlap."""
    return F.concat(
        *[find_matches(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS]
    )


def features(candidate: Column) -> Column:
    """Encode a candidate's kind, format and context as a numeric feature vector."""
    kind_one_hot = [candidate["kind"] == kind for kind in KINDS]
    values = [
        *kind_one_hot,
        *_extract_format_features(candidate["value"]).values(),
        *_extract_context_features(candidate).values(),
    ]
    return F.array(*[F.coalesce(value.cast("double"), F.lit(0.0)) for value in values])


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def compute_luhn_term(character: Column, index: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: (total + value) % 10)


def _extract_format_features(value: Column) -> dict[str, Column]:
    digits = extract_digits(value)
    groups = F.regexp_extract_all(value, F.lit("[0-9A-Za-z]+"), 0)
    group_lengths = F.transform(groups, lambda group: F.length(group))
    return {
        "length": F.length(value),
        "digits": F.length(digits),
        "groups": F.size(groups),
        "first_group": F.get(group_lengths, 0),
        "last_group": F.try_element_at(group_lengths, F.lit(-1)),
        "widest_group": F.array_max(group_lengths),
        "first_digit": F.ascii(digits),
        "passes_luhn": luhn_remainder(digits) == 0,
        "is_ip_address": value.rlike(_IPV4_PATTERN),
        "has_year": value.rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        "has_plus": value.startswith("+"),
        "has_brackets": value.rlike(r"[)\]]"),
        "dots": F.regexp_count(value, F.lit(r"\.")),
        "dashes": F.regexp_count(value, F.lit("-")),
        "spaces": F.regexp_count(value, F.lit(" ")),
        "ends_in_letters": value.rlike("[A-Za-z]{2}$"),
        "is_file_name": value.rlike(r"\.(?:png|jpe?g|gif|svg|js|css)$"),
    }


def _extract_context_features(candidate: Column) -> dict[str, Column]:
    before = candidate["before"]
    after = candidate["after"]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{keywords})\b[^0-9\n]*\z")

    keyword_matches = [
        F.when(candidate["kind"] == kind, is_preceded_by(CONTEXT_KEYWORDS[kind]))
        for kind in KINDS
    ]
    return {
        "own_cue": F.coalesce(*keyword_matches),
        "harmless_cue": is_preceded_by(NON_PII_KEYWORDS),
        "continues_a_token": before.rlike(r"(?:[0-9A-Za-z/#_=-]|[0-9][.\x20])\z"),
        "token_goes_on": after.rlike(r"^(?:[0-9A-Za-z/_]|[.\x20-][0-9])"),
        "is_amount": before.rlike(r"[$€£]\x20?\z")
        | after.rlike(r"^\x20?(?:[€%]|USD|EUR|km|kg)"),
    }
