"""Quality filtering by weak supervision.

Each rule votes for or against a document, or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and bad documents from the agreement between rules, without labels.
Documents are then classified by their posterior probability of being good, so no single rule acts
as a hard filter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm.boosting import sigmoid
from tunetill.llm.words import WORD_PATTERN, null_to_empty, words
from tunetill.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The model is fitted to vote pattern counts, and there can be up to 3 ** len(rules) patterns.
MAX_RULES = 12

# Prior pseudo-counts of (correct, incorrect) votes for each rule, per class.
_PRIOR_ON_GOOD = (19.5, 0.5)
_PRIOR_ON_BAD = (2.0, 2.0)
_CLASS_PRIORS = (4.0, 1.0)
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabellingRule:
    """A pair of SQL predicates on :func:`text_statistics`. If neither holds, the rule abstains."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return a column with the rule's vote: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabellingRule("length", "n_words >= 100", "n_words < 25"),
    LabellingRule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    LabellingRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabellingRule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    LabellingRule(
        "wordless",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    LabellingRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    LabellingRule(
        "exclamations",
        "n_exclamations < 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    LabellingRule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    LabellingRule(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    LabellingRule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.85)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior of the good class, and each rule's per-class accuracy excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and per-rule log-likelihood ratios for good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior_log_odds, good_weights, bad_weights = self.evidence()
        log_odds = F.lit(prior_log_odds)
        for index, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            vote = votes[index]
            log_odds += (
                F.when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return :func:`text_statistics` plus ``base_failed``, ``kept``, ``probability`` and ``votes``.

    ``base_failed`` is true if a document has fewer than ``MIN_WORDS`` words or consists mostly of
    repeated trigrams. Any other document is ``kept`` if its ``probability`` of being good is at
    least ``min_probability``.

    Null and empty texts have no words, so they fail. Every row is scored and contributes to the
    fit, including duplicates and rows with a null id. Other columns are ignored.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    stats_df = materialize(text_statistics(docs), "text_statistics")
    votes_df = stats_df.withColumn("votes", F.array(*[rule.vote() for rule in rules]))
    probability = fit_label_model(votes_df, len(rules)).posterior(F.col("votes"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return votes_df.select(
        *stats_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("probability"),
        "votes",
    )


def fit_label_model(votes_df: DataFrame, rule_count: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` of all rows (Dawid and Skene, 1979).

    Spark aggregates the vote pattern counts once, and EM runs on the driver using only those.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(-1, rule_count)
    counts = np.array([count for _, count in pattern_counts], dtype=float)
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def estimate_rate(
        successes: np.ndarray, failures: np.ndarray, prior: tuple[float, float]
    ) -> np.ndarray:
        return (successes + prior[0]) / (successes + failures + sum(prior))

    # Halve the initial probability per BAD vote. This breaks the symmetry between the two classes
    # and determines which one is "good".
    p_good = 0.5 ** bad_votes.sum(axis=1)
    while True:
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        good_accuracy = estimate_rate(
            good_counts @ good_votes, good_counts @ bad_votes, _PRIOR_ON_GOOD
        )
        bad_accuracy = estimate_rate(
            bad_counts @ bad_votes, bad_counts @ good_votes, _PRIOR_ON_BAD
        )
        model = LabelModel(
            estimate_rate(good_counts.sum(), bad_counts.sum(), _CLASS_PRIORS),
            good_accuracy,
            bad_accuracy,
        )
        prior_log_odds, good_weights, bad_weights = model.evidence()
        prev_p_good = p_good
        p_good = sigmoid(
            prior_log_odds + good_votes @ good_weights + bad_votes @ bad_weights
        )
        if counts @ np.abs(p_good - prev_p_good) <= _TOLERANCE * counts.sum():
            return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and count statistics over the full ``text`` of each row.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that repeat an earlier one.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    """
    text = null_to_empty("text")
    tokenized_df = docs.select(
        "doc_id",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    prepared_df = tokenized_df.withColumns(
        {
            "spaced": F.array_join("words", " "),
            "phrases": _sorted_trigrams(F.col("words")),
        }
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("spaced", F.lit(pattern))

    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length("spaced") - F.greatest(F.size("words") - 1, F.lit(0)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_non_letters": count_matches(r"[^\p{L}\p{M} ]"),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), "spaced"), F.lit(r" [^\p{L} ]++(?![^ ])")
        ),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
    }
    return prepared_df.select(
        "doc_id", *[expr.cast("long").alias(name) for name, expr in count_exprs.items()]
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigram at each position, sorted so that duplicates are adjacent.

    The trigrams at the last two positions are padded with nulls, so they never match another.
    """
    word_count = F.size(words)
    shifted_words = [
        F.slice(words, offset + 1, word_count).alias(f"word{offset}")
        for offset in range(3)
    ]
    return F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(1), word_count).alias("position"))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_equal(a: Column, b: Column) -> Column:
        return (
            (a["word2"] == b["word2"])
            & (a["word1"] == b["word1"])
            & (a["word0"] == b["word0"])
        )

    def is_repeated(trigram: Column, index: Column) -> Column:
        return is_equal(trigram, F.get(trigrams, index - 1)) | is_equal(
            trigram, F.get(trigrams, index + 1)
        )

    start_positions = F.filter(trigrams, is_repeated)["position"]
    covered_positions = F.flatten(
        F.transform(start_positions, lambda start: F.sequence(start, start + 2))
    )
    return F.size(F.array_distinct(covered_positions))
