"""Secret scanning with proximity matching for multi-part credentials.

Strong matches are always reported. Others, such as a user name, a host or a random-looking token,
are only sensitive in combination. These weak candidates are reported only when an interval join
finds a complementary candidate nearby in the same scope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetill.llm.joins import lookup_join
from tunetill.llm.spans import let, find_matches, redact_spans
from tunetill.llm.words import null_to_empty
from tunetill.operators.skew import salted_join
from tunetill.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MASK = "[SECRET]"
DEFAULT_MAX_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A regex for one part of a credential. Matches without ``must_contain`` are dropped.

    Unless ``bare`` is set, a match must include a colon or an equals sign, so texts with neither
    are skipped.
    """

    role: str
    pattern: str
    must_contain: str = ""
    bare: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SETTING_VALUE_PATTERN = r"""[^\s"',;&<>\[\]{}]++"""
_HOST_PATTERN = r"[A-Za-z0-9](?:\.?[A-Za-z0-9-])*+(?::[0-9]++)?"


def _build_setting_pattern(
    key_pattern: str, value_pattern: str = _SETTING_VALUE_PATTERN
) -> str:
    return rf"(?<![A-Za-z0-9])(?i:{key_pattern}){_ASSIGNMENT_PATTERN}{value_pattern}"


STRONG_DETECTORS = {
    "assign": Detector(
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        must_contain=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    "access": Detector(IDENTIFIER, "AKIA[A-Z0-9]{16,}", bare=True),
    "hex": Detector(SECRET, "[0-9a-f]{24,}", bare=True),
}
WEAK_DETECTORS = {
    "account": Detector(
        IDENTIFIER,
        _build_setting_pattern(
            "user(?:_?name|[_ ]?id)?|uid|login|account(?:_?name|_?s?id)?|(?:client|app|key)_?id"
        ),
    ),
    "passcode": Detector(
        SECRET,
        _build_setting_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|token|auth|(?:account|access)?key"
        ),
    ),
    "opaque": Detector(
        SECRET,
        "[A-Za-z0-9+/_-]{20,}+={0,2}",
        must_contain="^(?!/)(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        bare=True,
    ),
    "userinfo": Detector(SECRET, r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)"),
    "url": Detector(
        ENDPOINT, rf"(?<![a-z0-9+])[a-z][a-z0-9+]++://(?:[^\s/@]++@)?{_HOST_PATTERN}"
    ),
    "host": Detector(
        ENDPOINT,
        _build_setting_pattern(
            "host(?:name)?|server|endpoint", rf"{_HOST_PATTERN}(?!://)"
        ),
    ),
}
DETECTORS = STRONG_DETECTORS | WEAK_DETECTORS

# A scope ends at a blank line, a line of dashes, a code fence or an INI section header.
SCOPE_BREAK_PATTERN = r"\n(?=[\x20\t\r]*+\n|---|```|\[[^\]\n]{1,80}\]\r?\n)"
_SCOPE_BREAK_KIND = "scope_break"


def find_secrets(
    docs: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Scan (doc_id, text) rows for secrets and return (doc_id, findings) for each.

    ``findings`` lists (start, end, kind, role) sorted by start. It includes every match from
    ``STRONG_DETECTORS``, and matches from ``WEAK_DETECTORS`` that have a complementary candidate
    within ``max_distance`` characters in the same scope. A secret complements an identifier or an
    endpoint, and vice versa.

    Null and empty texts have no findings, and long texts are scanned in full. Every row gets its
    own result, even if its id is null or duplicated. Other columns are ignored.
    """
    return _scan_documents(docs, max_distance).select("document.doc_id", "findings")


def redact_secrets(
    docs: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Replace every span that :func:`find_secrets` reports with ``MASK``.

    All rows and all other columns are preserved, and null texts stay null.
    """
    findings = (
        _scan_documents(docs, max_distance).filter(F.size("findings") > 0).distinct()
    )
    df = docs.select(_document_key(), F.struct("*").alias("row"))
    df = lookup_join(df, findings, ["document"], "left")
    redacted = redact_spans(
        F.col("row.text"), F.col("findings"), lambda span: F.lit(MASK)
    )
    return df.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _document_key() -> Column:
    # The hash distinguishes texts that share an id, and the struct makes the join key null-safe.
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _scan_documents(docs: DataFrame, max_distance: int) -> DataFrame:
    if max_distance < 1:
        raise ValueError("reach must be at least one character")
    scanned = docs.select(
        _document_key(), _extract_candidates(null_to_empty("text")).alias("parts")
    )
    scanned = materialize(scanned, "credential_parts")
    linked = _link_weak_candidates(_assign_candidate_scopes(scanned), max_distance)
    strong_matches = F.filter(
        "parts", lambda candidate: candidate["kind"].isin(*STRONG_DETECTORS)
    )
    findings = F.sort_array(
        F.coalesce(F.concat(strong_matches, "linked"), strong_matches)
    )
    joined = salted_join(scanned, linked, ["document"], "left")
    return joined.select("document", findings.alias("findings"))


def _extract_candidates(text: Column) -> Column:
    """Extract all candidates from a text, plus its scope breaks if any candidate is weak."""
    prefiltered_text = F.when(text.contains(":") | text.contains("="), text).otherwise(
        ""
    )

    def detect(kind: str, detector: Detector) -> Column:
        matches = find_matches(
            text if detector.bare else prefiltered_text, kind, detector.pattern
        )
        valid = F.filter(
            matches, lambda match: match["value"].rlike(detector.must_contain)
        )
        role = F.lit(detector.role).alias("role")
        return F.transform(
            valid, lambda m: F.struct(m["start"], m["end"], m["kind"], role)
        )

    def add_scope_breaks(candidates: Column) -> Column:
        breaks = detect(
            _SCOPE_BREAK_KIND,
            Detector(_SCOPE_BREAK_KIND, SCOPE_BREAK_PATTERN, bare=True),
        )
        return F.when(
            _has_weak_candidate(candidates), F.concat(candidates, breaks)
        ).otherwise(candidates)

    return let(
        F.concat(*[detect(*entry) for entry in DETECTORS.items()]), add_scope_breaks
    )


def _has_weak_candidate(candidates: Column) -> Column:
    return F.exists(
        candidates, lambda candidate: candidate["kind"].isin(*WEAK_DETECTORS)
    )


def _assign_candidate_scopes(scanned: DataFrame) -> DataFrame:
    """Return (document, scope, part) for each candidate in documents that have a weak candidate."""
    docs_to_link = scanned.filter(_has_weak_candidate(F.col("parts"))).distinct()
    candidates = docs_to_link.select("document", F.explode("parts").alias("part"))
    is_break = F.col("part.kind") == _SCOPE_BREAK_KIND
    scope = F.count_if(is_break).over(
        Window.partitionBy("document").orderBy("part.start")
    )
    return candidates.withColumn("scope", scope).filter(~is_break)


def _link_weak_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return (document, linked), listing weak candidates with a complement within ``max_distance``.

    The interval join runs as an equi-join on bins of ``max_distance`` characters, so a candidate is
    only compared with its neighbours, even in a scope with thousands of candidates.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / max_distance), F.floor(end / max_distance))
        ).alias("cell")

    low = F.col("part.start") - max_distance
    high = F.col("part.end") + max_distance
    weak = candidates.filter(F.col("part.kind").isin(*WEAK_DETECTORS)).select(
        "*", explode_bins(low, high)
    )
    neighbours = candidates.select(
        "*", explode_bins(F.col("part.start"), F.col("part.end"))
    )
    neighbours = neighbours.select(F.struct("*").alias("other"))
    conditions = [
        *[F.col(key) == F.col(f"other.{key}") for key in ("document", "scope", "cell")],
        F.col("other.part.start") <= high,
        F.col("other.part.end") >= low,
        (F.col("part.role") == SECRET) != (F.col("other.part.role") == SECRET),
    ]
    linked = weak.join(neighbours, conditions, "left_semi")
    return linked.groupBy("document").agg(F.collect_set("part").alias("linked"))
