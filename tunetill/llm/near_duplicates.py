"""Near-duplicate detection based on the Jaccard similarity of word n-gram (shingle) sets.

Documents with identical sets are collapsed into one equivalence class. :class:`MetricJoin` runs an
exact similarity join on the classes, and the connected components of its links form the groups.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetill.llm.canopies import find_isolated_ids
from tunetill.llm.joins import lookup_join
from tunetill.llm.memory import use_small_batches
from tunetill.llm.metric_join import MetricJoin
from tunetill.llm.shingles import pack_shingle_sets, shingle_profile
from tunetill.operators.graphs import connected_components
from tunetill.operators.skew import salted_join
from tunetill.session import get_shuffle_partitions
from tunetill.sources.scratch import materialize


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **join_options: int
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each (doc_id, text) row of ``docs``.

    Two rows are linked if their ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``n_links``
    counts directly linked rows, including exact duplicates. ``join_options`` are passed to
    :class:`MetricJoin`.

    Texts are compared in full. A text that is null or has no words is never linked, even to an
    identical one. Repeated rows count as duplicates of each other. ``component_id`` is null only
    if every id in the group is null. Other columns are ignored.
    """
    metric_join = MetricJoin(_to_fraction(threshold), **join_options)
    profiles, classes, sets = _build_equivalence_classes(
        docs, width, metric_join.threshold
    )
    star_edges = materialize(metric_join.stars(sets), "link_stars")
    components = connected_components(star_edges.selectExpr("id AS src", "hub AS dst"))
    linked_classes = (
        star_edges.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id", "left")
        .join(sets.select("id", "fingerprint", "first_id"), "id")
        .withColumn("component", F.coalesce("component", "id"))
    )
    linked_classes = materialize(linked_classes, "linked_classes")
    component_ids = linked_classes.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    labelled = salted_join(linked_classes, component_ids, ["component"]).select(
        "fingerprint", "least_id", "links"
    )
    class_results = classes.join(labelled, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("least_id", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return salted_join(profiles, class_results, ["fingerprint"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_near_duplicate_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **join_options: int
) -> tuple[DataFrame, DataFrame]:
    """Return the near-duplicate pairs of equivalence classes, and the members of each class.

    Classes are linked as in :func:`find_near_duplicate_groups` and identified by their smallest
    document id. Pairs are (class_id, other_class_id, similarity) and members are
    (doc_id, class_id). Texts without words belong to no class.
    """
    metric_join = MetricJoin(_to_fraction(threshold), **join_options)
    profiles, classes, sets = _build_equivalence_classes(
        docs, width, metric_join.threshold
    )
    pairs = (
        metric_join.pairs(sets)
        .join(sets.select("id", "first_id"), "id")
        .join(sets.selectExpr("id AS other_id", "first_id AS second_id"), "other_id")
        .select(
            F.least("first_id", "second_id").alias("class_id"),
            F.greatest("first_id", "second_id").alias("other_class_id"),
            "similarity",
        )
    )
    members = salted_join(profiles, classes, ["fingerprint"])
    return pairs, members.select("doc_id", F.col("first_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id per :func:`find_near_duplicate_groups` group.

    Retained rows are unchanged. Rows with the same id, including null, are kept or dropped
    together; if kept, each of their distinct texts appears once.
    """
    join_key = F.struct("doc_id").alias("identity")
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_flags = (
        find_near_duplicate_groups(docs, width, threshold)
        .groupBy(join_key)
        .agg(
            F.max(is_representative).alias("stays"),
            (F.count("*") > 1).alias("repeated"),
        )
    )
    duplicate_ids = materialize(
        id_flags.filter("repeated OR NOT stays"), "duplicate_ids"
    )
    rows = docs.select(join_key, F.struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_ids.select("identity"), ["identity"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("stays").select("identity")
    if not repeated_ids.isEmpty():
        repeated_rows = lookup_join(rows, repeated_ids, ["identity"], "left_semi")
        hashed_rows = repeated_rows.withColumn("digest", F.sha2("row.text", 256))
        deduplicated = deduplicated.union(
            hashed_rows.dropDuplicates(["identity", "digest"]).drop("digest")
        )
    return deduplicated.select("row.*")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_equivalence_classes(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row profiles, equivalence classes, and the sets of classes that may have links.

    Shingles take more space than their source text, so they are recomputed where needed and
    materialized only for those candidate classes.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = docs.select("doc_id", shingle_profile("text", width).alias("own"))
    profiles = materialize(
        profiles.select("doc_id", "own.size", "own.fingerprint"), "profiles"
    )
    classes = (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    classes = materialize(classes, "shingle_classes")

    unique_ids = (
        profiles.groupBy(F.col("doc_id").alias("id")).count().filter("count = 1")
    )
    isolated_ids = find_isolated_ids(docs, width, threshold).join(
        unique_ids, "id", "left_semi"
    )
    candidate_classes = classes.join(
        isolated_ids.toDF("first_id"), "first_id", "left_anti"
    )
    candidate_ids = candidate_classes.select(
        F.struct(F.col("first_id").alias("doc_id")).alias("identity")
    )
    texts = docs.select(F.struct("doc_id").alias("identity"), "text")
    sets = (
        pack_shingle_sets(
            lookup_join(texts, candidate_ids, ["identity"], "left_semi"), width
        )
        .repartition(get_shuffle_partitions(docs.sparkSession), "fingerprint")
        .dropDuplicates(["fingerprint"])
        .join(classes, "fingerprint")
        .withColumn("id", F.monotonically_increasing_id())
    )
    return profiles, classes, materialize(sets, "shingle_sets")
