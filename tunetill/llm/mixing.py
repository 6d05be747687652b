"""Mix sources to target weights, solving a subset-sum problem to meet each token budget.

Each source is first repeated for as many full epochs as fit its target. Its documents are then
counted by exact length, a bounded knapsack picks how many of each length fill the remainder, and
that many are sampled in seeded order. Only a source's length histogram is gathered in one task,
never its documents.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm.joins import lookup_join
from tunetill.operators.ranking import with_global_row_number
from tunetill.sources.scratch import materialize

SourceWeightFn = Callable[[DataFrame], DataFrame]

# Tokens reserved for the knapsack solver, or four times the longest document if that is larger.
KNAPSACK_TOKENS = 65_536


def cycling_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(
            sources, [F.col("source").asc_nulls_last()], "place"
        )
        weight = F.lit(list(map(float, weights)))[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


def named_weights(weights: dict[str | None, float]) -> SourceWeightFn:
    """Return a function that assigns ``weights`` by source name, defaulting to 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def plan_mixture(
    docs: DataFrame,
    size: Column,
    weight_fn: SourceWeightFn,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often to include each document, returning (row, size, source_size, target, copies).

    ``docs`` must have ``doc_id`` and ``source``; ``row`` holds all its columns, whatever their
    names. ``size`` is a row's token count, with null treated as 0, and ``weight_fn`` adds a
    ``weight`` column to a table of sources. The budget, ``budget_share`` times the total token
    count, is allocated by weight. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed among the other sources.

    A null source is treated like any other. Rows without tokens appear only in their source's full
    epochs. Duplicate rows and rows with null ids count as separate documents. The result is
    deterministic for a given input and seed, regardless of partitioning, provided that rows with
    the same id are interchangeable.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        # The serial only breaks ties between rows with the same id. Materializing keeps it stable.
        F.struct(
            F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
            F.monotonically_increasing_id().alias("serial"),
        ).alias("draw"),
    )
    rows = materialize(rows, "mixture_rows")
    keys = ["origin", "size"]
    ranked = with_global_row_number(
        rows.select(*keys, "draw"), [*keys, "draw"], "position"
    )
    length_counts = ranked.groupBy(*keys).agg(
        F.count("*").alias("count"), F.min("position").alias("first")
    )
    length_counts = materialize(length_counts, "length_counts")

    sources = length_counts.groupBy("origin.source").agg(
        F.expr("sum(size * count) AS source_size")
    )
    targets = compute_source_targets(weight_fn(sources), budget_share, max_epochs)
    targets = targets.select(
        F.struct("source").alias("origin"), "source_size", "target"
    )
    quotas = _compute_quotas(length_counts.join(targets, "origin"), seed)
    sample_keys = ranked.select(
        F.col("position").alias("last"), F.col("draw").alias("last_draw")
    )
    cutoff_position = F.col("first") + F.greatest(F.col("quota") - 1, F.lit(0))
    cutoffs = quotas.withColumn("last", cutoff_position).join(sample_keys, "last")

    is_sampled = (F.col("quota") > 0) & (F.col("draw") <= F.col("last_draw"))
    copies = (F.col("epochs") + is_sampled.cast("int")).alias("copies")
    plan = lookup_join(rows, cutoffs, keys, "inner")
    return plan.select("row", "size", "source_size", "target", copies)


def mix_sources(
    docs: DataFrame, size: Column, weight_fn: SourceWeightFn, **options: float
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mixture` specifies."""
    plan = plan_mixture(docs, size, weight_fn, **options)
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("row", explode_copies).select("row.*")


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a token ``target`` to rows of (source_size, weight), using weighted water-filling.

    Each iteration caps the saturated sources and divides the remaining budget among the rest.
    """
    sources = materialize(sources, "mixture_sources")
    weight = F.col("weight")
    token_cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = token_cap <= level * weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(token_cap.cast("double"), level * weight)
            )
        level = next_level


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select for a total closest to ``budget``.

    All but roughly the last ``KNAPSACK_TOKENS`` are allocated proportionally across lengths. This
    preserves the source's length distribution and keeps the size of the knapsack table independent
    of the size of the source.
    """
    rng = np.random.default_rng(seed % 2**64)
    reserved_tokens = max(KNAPSACK_TOKENS, 4 * int(lengths.max()))
    sample_fraction = max(budget - reserved_tokens, 0) / max(int(lengths @ counts), 1)
    selected = np.zeros_like(counts)
    token_deficit = 0.0
    for index in np.argsort(-lengths)[: np.count_nonzero(lengths)]:
        token_deficit += sample_fraction * lengths[index] * counts[index]
        selected[index] = min(counts[index], token_deficit // lengths[index])
        token_deficit -= selected[index] * lengths[index]
    remaining = budget - int(lengths @ selected)
    return selected + bounded_knapsack(lengths, counts - selected, remaining, rng)


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``counts`` items of each length so that their sum is closest to ``budget``.

    Ties go to the smaller sum. Binary splitting divides each count into bundles of 1, 2, 4 and so
    on, which can represent any quantity. The DP table records the bundle that first reached each
    sum. Bundles are tried in random order to avoid bias towards any length.
    """
    max_sum = budget + min(budget, int(lengths.max()))
    bundles = []
    for index in np.flatnonzero(lengths):
        remaining_count = min(counts[index], max_sum // lengths[index])
        bundle_size = 1
        while remaining_count > 0:
            bundles.append((index, min(bundle_size, remaining_count)))
            remaining_count = remaining_count - bundle_size
            bundle_size = 2 * bundle_size

    reachable = np.zeros(max_sum + 1, dtype=bool)
    backpointers = np.zeros(max_sum + 1, dtype=np.int32)
    reachable[0] = True
    for bundle_index in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        index, quantity = bundles[bundle_index]
        tokens = quantity * lengths[index]
        new_sums = tokens + np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:])
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    remaining_sum = sums[np.abs(sums - budget).argmin()]
    while remaining_sum:
        index, quantity = bundles[backpointers[remaining_sum]]
        selected[index] += quantity
        remaining_sum -= quantity * lengths[index]
    return selected


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add each source's full ``epochs`` and each length's ``quota`` of extra documents."""

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        epoch_tokens = max(source["source_size"][0].as_py(), 1)
        epochs, remainder = divmod(round(source["target"][0].as_py()), epoch_tokens)
        quotas = fit_budget(
            source["size"].to_numpy(), source["count"].to_numpy(), remainder, seed
        )
        source = source.append_column("epochs", pa.array(np.full(len(source), epochs)))
        return source.append_column("quota", pa.array(quotas))

    schema = (
        length_counts.schema.toNullable().add("epochs", "long").add("quota", "long")
    )
    return length_counts.groupBy("origin").applyInArrow(compute_source_quotas, schema)
