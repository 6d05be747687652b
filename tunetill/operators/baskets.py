"""Exact counts of the item pairs and triples that occur in at least ``min_support`` baskets.

Three optimizations prevent one very large basket from causing quadratic work in a single task:

* Items in fewer than ``min_support`` baskets are pruned first, and triples are generated only from
  frequent pairs. Neither step can drop a frequent itemset.
* The largest baskets are counted with bitmasks instead of by enumeration. Each item has a mask of
  the ones that contain it, and an itemset's support in them is the number of bits its items share.
  Such a basket is needed only to discover itemsets that occur in no unmasked basket, so it is
  pruned to the items and pairs that also occur in ``min_support - 1`` larger baskets. All of those
  pairs are frequent.
* The remaining items of a large basket are split into tiles of about ``tile_size`` items, and each
  pair of tiles is a separate unit of work.

Combinations are generated within tiles and counted map-side.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.operators.ranking import with_global_row_number
from tunetill.operators.skew import (
    compute_hot_key_fanout,
    join_with_fanout,
    salted_join,
    will_be_broadcast,
)
from tunetill.session import get_shuffle_partitions
from tunetill.sources.scratch import checkpoint

TILE_SIZE = 256
_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for frequent itemset counting.

    ``items`` has (item_id, item, support) for the frequent items, with smaller ids for rarer ones.
    Itemsets are reported using these ids. ``tiles`` has one row per basket tile, with its members
    in ``held``. ``is_tiled`` is true if any basket exceeds the tile size.
    """

    items: DataFrame
    tiles: DataFrame
    min_support: int
    is_tiled: bool

    @property
    def members(self) -> DataFrame:
        """One row for each member of a basket, with its ``item_id`` and ``mask``."""
        return self.tiles.select(*_tile_key_columns(self.tiles), F.inline("held"))


def prepare_baskets(
    memberships: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> Baskets:
    """Prune and tile distinct, non-null (basket, item) rows.

    The input is read several times, so checkpoint it first.
    """
    basket_sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = checkpoint(basket_sizes.filter(F.col("size") > tile_size))
    is_tiled = not large_baskets.isEmpty()
    if is_tiled:
        layout = _compute_tile_layout(large_baskets, tile_size)
        with_layout = salted_join(memberships, layout, ["basket"], "left").fillna(
            {"tiles": 1, "bit": 0}
        )
    else:
        with_layout = memberships.withColumns(
            {"tiles": F.lit(1), "bit": F.lit(0).cast("long")}
        )

    frequent_items = (
        with_layout.groupBy("item")
        .agg(F.count("*").alias("support"), F.bit_or("bit").alias("mask"))
        .filter(F.col("support") >= min_support)
    )
    items = with_global_row_number(frequent_items, ["support", "item"], "item_id")
    members = (
        join_with_fanout(
            with_layout, items, ["item"], compute_hot_key_fanout(memberships, ["item"])
        )
        .filter(_may_reach_min_support(F.col("mask"), min_support))
        .select("basket", "tiles", "bit", F.struct("item_id", "mask").alias("member"))
    )
    tiles = _tiles(members)
    return Baskets(
        items.select("item_id", "item", "support"), tiles, min_support, is_tiled
    )


def checkpoint_baskets(baskets: Baskets) -> Baskets:
    """Checkpoint the tiles so that pair and triple counting can both reuse them.

    Triple counting shuffles the basket key with every pair, so single-tile baskets get a numeric
    surrogate key instead.
    """
    is_single_tile = F.col("tiles") == 1
    key_exprs = {
        "basket": F.when(~is_single_tile, F.col("basket")),
        "serial": F.when(is_single_tile, F.monotonically_increasing_id()),
    }
    return replace(baskets, tiles=checkpoint(baskets.tiles.withColumns(key_exprs)))


def find_frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return (id_1, id_2, n_baskets) for every frequent pair, with ``id_1 < id_2``."""
    return _count_frequent_itemsets(
        _generate_pairs(baskets.tiles, baskets),
        ["low.item_id", "high.item_id"],
        baskets,
    )


def find_frequent_triples(baskets: Baskets, frequent_pairs: DataFrame) -> DataFrame:
    """Return (id_1, id_2, id_3, n_baskets) for every frequent triple, given the frequent pairs.

    Each basket is projected on each of its items, keeping the items that form a frequent pair with
    it. A triple is then its rarest item plus a pair from that item's projection.
    """
    tiles = _build_tiles_for_triples(baskets, frequent_pairs)
    key_cols = _tile_key_columns(tiles)
    occurrences = _generate_pairs(tiles, baskets).select(
        *key_cols,
        F.col("low.item_id").alias("id_1"),
        F.col("high.item_id").alias("id_2"),
        # Projected members use the pair's mask, so ANDing two of them gives the triple's mask.
        _shared_mask().alias("mask"),
    )
    fanout = compute_hot_key_fanout(
        frequent_pairs, ["id_1", "id_2"], counted_in="n_baskets"
    )
    paired_item = F.struct(F.col("id_2").alias("item_id"), "mask")
    projected = join_with_fanout(
        occurrences, frequent_pairs, ["id_1", "id_2"], fanout, "left_semi"
    ).select(*key_cols, "id_1", paired_item.alias("member"))
    triples = _generate_pairs(_tiles(projected), baskets)
    return _count_frequent_itemsets(
        triples, ["id_1", "low.item_id", "high.item_id"], baskets
    )


def with_items(itemsets: DataFrame, baskets: Baskets) -> DataFrame:
    """Replace each column ``id_<n>`` with ``item_<n>`` and ``support_<n>``."""
    for id_col in [name for name in itemsets.columns if name.startswith("id_")]:
        position = id_col.removeprefix("id_")
        items = baskets.items.toDF(id_col, f"item_{position}", f"support_{position}")
        support_col = f"support_{position}"
        fanout = (
            None
            if will_be_broadcast(items)
            else compute_hot_key_fanout(items, [id_col], support_col)
        )
        itemsets = join_with_fanout(itemsets, items, [id_col], fanout).drop(id_col)
    return itemsets


def _compute_tile_layout(large_baskets: DataFrame, tile_size: int) -> DataFrame:
    """Return each large basket's tile count and mask bit. The bit is 0 for all but the largest."""
    ranked = with_global_row_number(large_baskets, [F.desc("size"), "basket"], "place")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("place") - 1).cast("int")
    )
    return ranked.select(
        "basket",
        F.ceil(F.col("size") / tile_size).cast("int").alias("tiles"),
        F.when(F.col("place") <= _MASK_BITS, bit).otherwise(0).alias("bit"),
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Hash ``member`` values into tiles of sorted members, grouping by all other columns."""
    tile_id = F.pmod(F.hash("member.item_id"), F.col("tiles")).alias("tile")
    sorted_members = F.sort_array(F.collect_list("member")).alias("held")
    return members.groupBy(*members.drop("member").columns, tile_id).agg(sorted_members)


def _tile_key_columns(tiles: DataFrame) -> list[str]:
    return tiles.drop("tile", "held").columns


def _build_tiles_for_triples(baskets: Baskets, frequent_pairs: DataFrame) -> DataFrame:
    """Tile only the items in at least two frequent pairs, as a frequent triple requires."""
    pair_items = frequent_pairs.select(
        F.explode(F.array("id_1", "id_2")).alias("item_id")
    )
    candidate_items = pair_items.groupBy("item_id").count().filter(F.col("count") >= 2)
    fanout = compute_hot_key_fanout(baskets.items, ["item_id"], counted_in="support")
    candidate_members = join_with_fanout(
        baskets.members, candidate_items, ["item_id"], fanout, "left_semi"
    )
    return _tiles(
        candidate_members.select(
            *_tile_key_columns(baskets.tiles),
            F.struct("item_id", "mask").alias("member"),
        )
    )


def _generate_pairs(tiles: DataFrame, baskets: Baskets) -> DataFrame:
    """Generate (``low``, ``high``) member pairs within and across tiles with the same key."""
    key_cols = _tile_key_columns(tiles)
    following_members = F.slice("held", F.col("index") + 2, F.size("held"))
    intra_tile_pairs = tiles.select(
        *key_cols, "held", F.posexplode("held").alias("index", "low")
    ).select(*key_cols, "low", F.explode(following_members).alias("high"))
    if not baskets.is_tiled:
        return intra_tile_pairs

    partner_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner")
    tile_pair = F.array(
        F.least("tile", "partner"), F.greatest("tile", "partner")
    ).alias("cell")
    cross_tile_pairs = (
        tiles.select("*", partner_tile)
        .filter(F.col("partner") != F.col("tile"))
        .select(*key_cols, tile_pair, "held")
        # Tile pairs are small but explode into many rows, so AQE must not coalesce the partitions.
        .repartition(get_shuffle_partitions(tiles.sparkSession), *key_cols, "cell")
        .groupBy(*key_cols, "cell")
        .agg(F.collect_list("held").alias("both"))
        .select(*key_cols, "both", F.explode(F.get("both", 0)).alias("one"))
        .select(*key_cols, "one", F.explode(F.get("both", 1)).alias("other"))
        .select(*key_cols, F.least("one", "other"), F.greatest("one", "other"))
    )
    return intra_tile_pairs.union(cross_tile_pairs).filter(
        _may_reach_min_support(_shared_mask(), baskets.min_support)
    )


def _count_frequent_itemsets(
    occurrences: DataFrame, id_cols: list[str], baskets: Baskets
) -> DataFrame:
    item_ids = [F.col(name).alias(f"id_{n}") for n, name in enumerate(id_cols, 1)]
    n_baskets = F.count_if(F.col("bit") == 0) + F.max(F.bit_count(_shared_mask()))
    itemset_counts = occurrences.groupBy(*item_ids).agg(n_baskets.alias("n_baskets"))
    return itemset_counts.filter(F.col("n_baskets") >= baskets.min_support)


def _shared_mask() -> Column:
    return F.col("low.mask").bitwiseAND(F.col("high.mask"))


def _may_reach_min_support(mask: Column, min_support: int) -> Column:
    """Check that the basket is unmasked, or that ``mask`` includes enough larger baskets."""
    bit = F.col("bit")
    return (bit == 0) | (F.bit_count(mask.bitwiseAND(bit - 1)) >= min_support - 1)
