"""An exact similarity self-join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells, and sets near a boundary are replicated into the
neighbouring cell's window (after Jacox and Samet, 2008). Spark repeats this while a region is too
large for one task, and each task then applies the same partitioning locally.

A group of near duplicates forms a dense region that no pivot can split. Its core is a clique by
the triangle inequality, so its links are counted without comparisons. The remaining sets are
compared in tiles of bounded size, distributed across all executors.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tunetill.llm.canopies import canopies
from tunetill.llm.joins import lookup_join
from tunetill.llm.shingles import unpacked
from tunetill.llm.voronoi import (
    MAX_REMAINING_WORK_RATIO,
    NUM_PIVOTS,
    assign_cells,
    in_core,
    join_region,
)
from tunetill.operators.ranking import top_n_per_group
from tunetill.operators.skew import (
    compute_hot_key_fanout,
    join_with_fanout,
    salted_join,
)
from tunetill.session import get_shuffle_partitions
from tunetill.sources.scratch import materialize

# Each set counts as at least this many shingles, which also bounds the number of sets per task.
_MIN_WEIGHT = 500


@dataclass(frozen=True)
class MetricJoin:
    """Self-join that links shingle sets with a Jaccard similarity of at least ``threshold``.

    Input rows are distinct, non-empty sets with columns (id, size, copies, shingles). A task holds
    at most about twice ``task_shingles`` shingles at a time.
    """

    threshold: Fraction
    task_shingles: int = 500_000

    def pairs(self, sets: DataFrame) -> DataFrame:
        """Return (id, other_id, similarity) once per linked pair, with the smaller id first."""
        threshold, (small, dense) = self.threshold, self._regions(sets)
        without_cliques = sets.withColumn("clique", F.lit(None).cast("string"))
        return self._tiles(small, dense, without_cliques).applyInArrow(
            lambda tile: _list_links(tile, threshold),
            "id long, other_id long, similarity double",
        )

    def stars(self, sets: DataFrame) -> DataFrame:
        """Return (id, hub, links) star edges with the same connectivity as :meth:`pairs`.

        This takes only a few rows per set. Within each tile or clique, ``hub`` is the smallest id
        reachable from a linked set, and ``links`` is the sum of its neighbours' ``copies``.
        """
        threshold, (small, dense) = self.threshold, self._regions(sets)
        cliques = (
            dense.filter("in_core").groupBy("id").agg(F.min("region").alias("clique"))
        )
        tile_edges = self._tiles(
            small, dense, sets.join(cliques, "id", "left")
        ).applyInArrow(
            lambda tile: _summarise_links(tile, threshold),
            "id long, hub long, links long",
        )
        return tile_edges.union(
            _cliques_to_star_edges(cliques.join(sets.select("id", "copies"), "id"))
        )

    def _regions(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members of regions that fit in one task, and of regions too dense to split."""
        members = self._starting_regions(sets)
        small = []
        dense = []
        for level in itertools.count():
            members = self._with_blocks(materialize(members, "region_members"))
            small.append(members.filter("blocks = 1"))
            large = members.filter("blocks > 1")
            if large.isEmpty():
                break
            members, unsplit = self._split(large, sets, level)
            dense.append(unsplit)
        small = reduce(DataFrame.unionByName, small)
        if not dense:
            return small, small.withColumn("in_core", F.lit(False)).limit(0)
        return small, materialize(reduce(DataFrame.unionByName, dense), "dense_members")

    def _tiles(
        self, small: DataFrame, dense: DataFrame, sets: DataFrame
    ) -> GroupedData:
        """Group sets by tile: a pair of blocks in one region, or a block paired with itself."""
        dense = self._around_clique(dense.join(sets.select("id", "clique"), "id"))
        members = small.unionByName(dense.select(small.columns)).join(
            sets.drop("size"), "id"
        )
        tiles = F.transform(
            _all_block_ids(),
            lambda other_block: F.sort_array(F.array("block", other_block)),
        )
        tiled = members.withColumn("tile", F.explode(tiles))
        keys = ["region", "tile"]
        return tiled.repartition(
            get_shuffle_partitions(sets.sparkSession), *keys
        ).groupBy(*keys)

    def _around_clique(self, dense: DataFrame) -> DataFrame:
        """Reassign blocks to skip comparisons within each region's largest clique.

        The clique's blocks are numbered last, and each member is compared only with block ids
        below its ``blocks`` value.
        """
        weight, clique = F.col("weight"), F.col("clique")
        layouts = (
            dense.groupBy("region", "blocks", "clique")
            .agg(F.sum(weight).alias("weight"))
            .groupBy("region", "blocks")
            .agg(
                F.max(F.when(clique.isNotNull(), F.struct(weight, clique))).alias(
                    "core"
                ),
                F.sum(weight).alias("total"),
            )
        )
        is_core = clique == F.col("core.clique")
        core_weight = F.zeroifnull("core.weight")
        core_blocks = F.ceil(core_weight / self.task_shingles)
        non_core_blocks = F.ceil((F.col("total") - core_weight) / self.task_shingles)
        block_columns = {
            "block": F.when(
                is_core, non_core_blocks + _block_id(core_blocks)
            ).otherwise(_block_id(non_core_blocks)),
            "blocks": F.when(is_core, non_core_blocks).otherwise(
                non_core_blocks + core_blocks
            ),
        }
        with_layout = dense.join(_replicate_per_block(layouts), ["region", "block"])
        return with_layout.withColumns(block_columns).filter("blocks > 0")

    def _starting_regions(self, sets: DataFrame) -> DataFrame:
        members = canopies(sets, self.threshold).join(sets.select("id", "size"), "id")
        return members.select(
            "*", F.posexplode("canopies").alias("place", "canopy")
        ).select(
            F.col("canopy").cast("string").alias("region"),
            "id",
            F.lit(True).alias("home"),
            F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight"),
            F.slice("canopies", 1, F.col("place")).alias("earlier_canopies"),
        )

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        """Hash members into task-sized blocks, adding the count ``blocks`` and the id ``block``."""
        num_blocks = F.least(F.ceil(F.sum("weight") / self.task_shingles), F.count("*"))
        sizes = members.groupBy("region").agg(
            num_blocks.alias("blocks"), F.count("*").alias("members")
        )
        sizes = materialize(sizes.filter("blocks > 1"), "large_regions")
        fanout = compute_hot_key_fanout(sizes, ["region"], counted_in="members")
        with_sizes = join_with_fanout(
            members, sizes.drop("members"), ["region"], fanout, "left"
        )
        return with_sizes.fillna({"blocks": 1}).withColumn(
            "block", _block_id(F.col("blocks"))
        )

    def _split(
        self, large: DataFrame, sets: DataFrame, level: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split large regions into cells where that saves enough comparisons.

        Return the members of the new subregions and the members of the unsplit regions.
        """
        assignments = materialize(self._placed(large, sets, level), "cell_members")
        cell_stats = assignments.groupBy("region", "blocks", "cell").agg(
            F.count("*").alias("members"),
            F.count_if("home").cast("double").alias("homes"),
            F.count_if("is_own").alias("owners"),
        )
        remaining_work_ratio = F.sum(F.col("members") * F.col("homes")) / (
            F.sum("owners") * F.sum("homes")
        )
        split_plan = cell_stats.groupBy("region", "blocks").agg(
            (remaining_work_ratio <= MAX_REMAINING_WORK_RATIO).alias("splits"),
            F.collect_list(F.when(F.col("homes") > 0, F.col("cell"))).alias(
                "inhabited"
            ),
        )
        split_plan = materialize(
            _replicate_per_block(split_plan.filter("splits")), "split_regions"
        )
        reassigned = assignments.join(split_plan, ["region", "block"]).filter(
            "array_contains(inhabited, cell)"
        )
        reassigned = reassigned.withColumn("region", F.concat_ws("/", "region", "cell"))
        unsplit = assignments.filter("is_own").join(
            split_plan, ["region", "block"], "left_anti"
        )
        return reassigned.select(large.drop("blocks", "block").columns), unsplit.drop(
            "cell", "is_own"
        )

    def _placed(self, large: DataFrame, sets: DataFrame, level: int) -> DataFrame:
        """Return one row per member and ``cell`` whose window contains it.

        ``home`` can remain true only in the member's primary cell.
        """
        threshold = self.threshold
        with_shingles = lookup_join(
            sets.select("id", "shingles"), large, ["id"], "inner"
        )
        sample_order = [F.xxhash64("id", F.lit(level)), "id"]
        pivots = top_n_per_group(
            with_shingles.filter("home"), ["region"], sample_order, NUM_PIVOTS
        )
        pivots = materialize(
            pivots.select("region", "blocks", "rank", "shingles"), "pivots"
        )
        schema = f"{large.schema.toNullable().toDDL()}, cell long, is_own boolean, in_core boolean"
        return (
            with_shingles.groupBy("region", "block")
            .cogroup(_replicate_per_block(pivots).groupBy("region", "block"))
            .applyInArrow(
                lambda block, pivot_rows: _assign_cells(block, pivot_rows, threshold),
                schema,
            )
        )


def _cliques_to_star_edges(members: DataFrame) -> DataFrame:
    """Convert (id, clique, copies) to (id, hub, links), treating each clique as fully connected."""
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("hub"), F.sum("copies").alias("all")
    )
    star_edges = salted_join(members, cliques, ["clique"])
    return star_edges.select(
        "id", "hub", (F.col("all") - F.col("copies")).alias("links")
    )


def _block_id(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks)


def _all_block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)


def _replicate_per_block(regions: DataFrame) -> DataFrame:
    return regions.withColumn("block", F.explode(_all_block_ids())).drop("blocks")


def _assign_cells(
    block: pa.Table, pivot_rows: pa.Table, threshold: Fraction
) -> pa.Table:
    """Assign one block's members to the pivots' cells, returning a row per member and cell."""
    members = list(map(unpacked, block["shingles"]))
    pivots = list(map(unpacked, pivot_rows.sort_by("rank")["shingles"]))
    primary_cells, windows = assign_cells(members, pivots, threshold)
    rows, cells = np.nonzero(windows)
    replicas = block.drop_columns("shingles").take(rows)
    is_primary = primary_cells[rows] == cells
    cell_columns = {
        "home": replicas["home"].to_numpy() & is_primary,
        "cell": cells,
        "is_own": is_primary,
        "in_core": in_core(members, pivots, threshold)[rows],
    }
    return pa.table(dict(zip(replicas.column_names, replicas.columns)) | cell_columns)


def _list_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    links = [
        (np.full(len(neighbours), ids[row]), ids[neighbours], similarities)
        for row, neighbours, similarities in _iter_tile_links(tile, threshold)
    ]
    columns = map(np.concatenate, zip((ids[:0], ids[:0], np.zeros(0)), *links))
    return pa.table(list(columns), ["id", "other_id", "similarity"])


def _summarise_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    hubs = ids.copy()
    link_counts = np.zeros_like(copies)
    for row, neighbours, _ in _iter_tile_links(tile, threshold):
        link_counts[row] += copies[neighbours].sum()
        link_counts[neighbours] += copies[row]
        hubs_to_merge = np.append(hubs[neighbours], hubs[row])
        if hubs_to_merge.min() != hubs_to_merge.max():
            hubs[np.isin(hubs, hubs_to_merge)] = hubs_to_merge.min()
    return pa.table({"id": ids, "hub": hubs, "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_tile_links(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield links between a tile's blocks, skipping those covered by a clique or earlier canopy."""
    sets = list(map(unpacked, tile["shingles"]))
    earlier_canopies = list(map(set, tile["earlier_canopies"].to_pylist()))
    cliques = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_home = tile["home"].to_numpy()
    blocks = tile["block"].to_numpy()
    for left_block, right_block in set(itertools.permutations(tile["tile"][0].as_py())):
        home_rows, candidate_rows = map(
            np.flatnonzero, [is_home & (blocks == left_block), blocks == right_block]
        )
        for row, neighbours, similarities in join_region(
            sets, home_rows, candidate_rows, threshold
        ):
            is_new = (cliques[neighbours] != cliques[row]) | (cliques[row] < 0)
            if earlier_canopies[row]:
                is_new &= [
                    earlier_canopies[row].isdisjoint(earlier_canopies[other])
                    for other in neighbours
                ]
            yield row, neighbours[is_new], similarities[is_new]
