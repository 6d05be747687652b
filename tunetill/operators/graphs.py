"""Iterative graph algorithms as joins and aggregations.

Hubs are salted in the joins and combined map-side in the aggregations. Lineage is cut on shared
storage, so a lost executor costs at most the steps since the last cut.
"""

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.operators.ranking import with_global_row_number
from tunetill.operators.skew import (
    compute_hot_key_fanout,
    join_with_fanout,
    salted_join,
)
from tunetill.session import cached
from tunetill.sources.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 5
MAX_BROADCAST_LABELS = 2_000_000
EDGES_PER_TASK = 500_000
_RESCALED_CHECKPOINTS = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """(id, score): weighted PageRank, each score within ``tolerance`` of its own fixed point.

    ``nodes`` has distinct ``id`` values and ``edges`` has (src, dst, weight) between them. A node
    without outgoing edges spreads its score evenly. That only scales all scores alike, so the
    iteration solves ``rank = 1 + damping * inflow`` and the scores are normalised at the end.

    If one more step moves no rank by more than ``e``, every rank is within the share ``e`` of its
    limit. The loop stops on that bound, not after a fixed number of steps.
    """
    edges = edges.withColumnRenamed("src", "id")
    fanout = compute_hot_key_fanout(edges, ["id"])
    outflow = edges.groupBy("id").agg(F.sum("weight").alias("outflow"))
    shares = join_with_fanout(edges, outflow, ["id"], fanout).select(
        "id", "dst", (damping * F.col("weight") / F.col("outflow")).alias("share")
    )
    # A link to itself without a share keeps every node, and its earlier rank, in each step.
    links = checkpoint(shares.union(nodes.select("id", "id", F.lit(None))))
    rank = F.col("rank")
    earlier = F.col("earlier")
    share = F.col("share")

    ranks = nodes.select("id", F.lit(1 / (1 - damping)).alias("rank"))
    for checkpoints in itertools.count(1):
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = (
                _join_source_values(links, ranks.select("id", "rank"), fanout)
                .groupBy(F.col("dst").alias("id"))
                .agg(
                    (1 + F.coalesce(F.sum(share * rank), F.lit(0))).alias("rank"),
                    F.max(F.when(share.isNull(), rank)).alias("earlier"),
                )
            )
        ranks = checkpoint(ranks)
        count, total, gain, moved = ranks.agg(
            F.count("*"),
            F.sum(rank),
            F.sum(rank - earlier),
            F.max(F.abs(rank - earlier)),
        ).first()
        log.info("PageRank over %d nodes: greatest change %s", count, moved)
        if count == 0 or moved <= tolerance / (2 + tolerance):
            return ranks.select("id", (rank / (total or 1)).alias("score"))
        # The total converges slowest, so early on, jump to the scale at which a step keeps it.
        # The plain steps after that are certain to converge.
        if checkpoints <= _RESCALED_CHECKPOINTS:
            ranks = ranks.withColumn("rank", 1 + (rank - 1) * (count / (count - gain)))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for each linked node that is not itself the least id of its component.

    ``edges`` has (src, dst). Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes about log(n) passes even for a chain of n nodes.
    """
    edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    while True:
        edges = materialize(edges.distinct(), "component_edges")
        ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "id"))
        roles = ends.groupBy("id").agg(
            F.max("is_high").alias("is_high"), F.count("*").alias("n")
        )
        if roles.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty():
            return edges.toDF("id", "component")
        fanout = compute_hot_key_fanout(ends, ["id"])
        edges = _small_star(_large_star(edges, fanout), fanout)


def label_propagation(edges: DataFrame) -> DataFrame:
    """(id, label): communities in which each node has the label that weighs most around it.

    ``edges`` has (src, dst, weight), once in each direction. In each step a different half of the
    nodes, chosen by hash, may move: neighbours that all moved at once could swap labels forever.
    The steps go on until no node wants to move.

    Nodes are numbered in the order of their ids, so a label takes two numbers. While at most
    ``MAX_BROADCAST_LABELS`` exist, they are sent to the links, which lie with the node that they
    vote for and are never shuffled again. That also bounds a hub's links. Beyond it, the steps
    are salted joins.
    """
    degrees = edges.groupBy(F.col("src").alias("name")).agg(
        F.count("*").alias("degree")
    )
    nodes = with_global_row_number(degrees, ["name"], "id")
    n_nodes, n_edges = nodes.agg(F.count("*"), F.zeroifnull(F.sum("degree"))).first()
    names = nodes.select("name", "id")
    fanout = compute_hot_key_fanout(nodes, ["name"], counted_in="degree")
    for end in ("src", "dst"):
        numbers = names.toDF("name", end).hint("shuffle_hash")
        edges = join_with_fanout(
            edges.withColumnRenamed(end, "name"), numbers, ["name"], fanout
        )
        edges = edges.select("src", "dst", "weight")
    # A link to itself without a weight tells each node its current label.
    links = edges.toDF("id", "dst", "weight").union(
        nodes.select("id", "id", F.lit(None))
    )
    links = materialize(links, "links")

    if n_nodes <= MAX_BROADCAST_LABELS:
        tasks = max(
            n_edges // EDGES_PER_TASK,
            links.sparkSession.sparkContext.defaultParallelism,
        )
        with cached(links.repartition(tasks, "dst")) as placed:
            # The planner knows how a cache is partitioned only once it is filled.
            placed.count()
            labels = _propagate_until_converged(
                names, lambda sent: placed.join(F.broadcast(sent), "id")
            )
    else:
        hubs = compute_hot_key_fanout(nodes, ["id"], counted_in="degree")
        labels = _propagate_until_converged(
            names, lambda sent: _join_source_values(links, sent, hubs)
        )
    named = salted_join(
        labels.toDF("id", "number"), names.toDF("label", "number"), ["number"]
    )
    return named.select("id", "label")


def _propagate_until_converged(
    names: DataFrame, send: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """(name, label) once no node wants to move. ``send`` gives each link its source's label."""
    weight = F.col("weight")
    labels = names.withColumn("label", F.col("id"))
    for step in itertools.count(1):
        votes = (
            send(labels.select("id", "label"))
            .groupBy("dst", "label")
            .agg(
                F.round(F.sum(weight), 9).alias("vote"),
                F.max(weight.isNull()).alias("is_own"),
            )
        )
        choices = votes.groupBy(F.col("dst").alias("id")).agg(
            F.max(F.struct("vote", "is_own", "label"))["label"].alias("wanted"),
            F.max(F.when(F.col("is_own"), F.col("label"))).alias("own"),
        )
        may_move = F.hash("name", F.lit(step)) > 0
        chosen = F.when(may_move, F.col("wanted")).otherwise(F.col("own"))
        labels = choices.join(names, "id").withColumn("label", chosen)
        if step % STEPS_PER_CHECKPOINT == 0:
            labels = checkpoint(labels)
            unsettled = labels.filter(F.col("label") != F.col("wanted")).count()
            log.info(
                "Label propagation, step %d: %d nodes would still move", step, unsettled
            )
            if unsettled == 0:
                return labels.select("name", "label")


def _join_source_values(
    links: DataFrame, values: DataFrame, fanout: Column | None
) -> DataFrame:
    """Each link with the value of its source. Steps between two cuts share one shuffle of links."""
    # Joins imply these filters in some steps only. Stated for all, they keep the shuffles equal.
    links = links.filter("id IS NOT NULL AND dst IS NOT NULL")
    return join_with_fanout(links, values.hint("shuffle_hash"), ["id"], fanout)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, fanout: Column | None) -> DataFrame:
    """Link every node's greater neighbours to its least neighbour."""
    joined = join_with_fanout(
        edges.withColumnRenamed("low", "id"),
        _min_neighbours(edges),
        ["id"],
        fanout,
        "left",
    )
    return joined.select("high", F.coalesce("least", "id").alias("low")).distinct()


def _small_star(edges: DataFrame, fanout: Column | None) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    joined = join_with_fanout(
        edges.withColumnRenamed("high", "id"), _min_neighbours(edges), ["id"], fanout
    )
    high = F.when(F.col("low") == F.col("least"), F.col("id")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low"))
