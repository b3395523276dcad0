"""Grouping items that mostly occur in the same baskets, without pairing up everything in a basket.

Pairing is quadratic in a basket's width, so three exact reductions come first:

- Items found in the very same baskets become one node, and baskets with the same nodes become one
  weighted basket. Copies of a wide basket thus shrink to a single node.
- A node looks for partners only in its narrowest baskets (a prefix filter; Chaudhuri et al., "A Primitive
  Operator for Similarity Joins in Data Cleaning", 2006). It skips fewer baskets than a link needs, so no
  partner escapes it, and a lone wide basket is never expanded.
- The few partners whom the skipped baskets could still decide are looked up in those baskets by key.

What remains to be paired is dealt out over the cluster, a few nodes of a basket at a time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    format_string,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starkiln.operators.components import connected_components
from starkiln.operators.joins import lookup_join
from starkiln.session import shuffle_partitions
from starkiln.sources.scratch import stage

# Equally wide baskets are put in an order by this many classes of their hash, so that a node can skip some of them.
WIDTH_CLASSES = 64
NODES_PER_CHUNK = 32


def find_overlap_groups(
    baskets: DataFrame, basket: str, items: str, min_shared: int, min_share: float
) -> DataFrame:
    """Give every `item` its `size` (its number of baskets) and a `group` label.

    `baskets` has one row per `basket` with an array of distinct `items`. Two items are linked if they
    share at least `min_shared` baskets, and these are at least `min_share` of the smaller item's. Items
    have the same label exactly when a chain of links connects them.
    """
    width = size(items).cast("long") * WIDTH_CLASSES + pmod(
        xxhash64(basket), lit(WIDTH_CLASSES)
    )
    entries = baskets.select(
        col(basket).alias("basket"), width.alias("width"), explode(items).alias("item")
    )
    profiles = stage(_item_profiles(entries, min_shared, min_share), "items")
    can_link = col("size") >= col("needed")
    reduced = stage(_reduce_baskets(entries, profiles.filter(can_link)), "baskets")
    roots = connected_components(_find_linked_pairs(reduced), "node", "partner")
    group = when(can_link, coalesce("root", "node")).otherwise(
        concat(lit("only "), "item")
    )
    return lookup_join(profiles, roots, "node", "left").select(
        "item", "size", group.alias("group")
    )


def _item_profiles(entries: DataFrame, min_shared: int, min_share: float) -> DataFrame:
    """Per item: its `node`, the shared baskets `needed` for a link, and which baskets it searches.

    A node is named by its size and a 128-bit fingerprint of its baskets, so names sort by size. The
    item searches baskets up to `widest_searched` and leaves out the `skipped` wider ones.
    """
    by_width = entries.groupBy("item", "width").agg(
        count("*").alias("baskets"),
        bit_xor(xxhash64(lit(1), "basket")).alias("upper"),
        bit_xor(xxhash64(lit(2), "basket")).alias("lower"),
    )
    of_item = Window.partitionBy("item")
    counted = by_width.withColumns(
        {
            "size": F.sum("baskets").over(of_item),
            "wider": F.sum("baskets").over(of_item.orderBy(desc("width")))
            - col("baskets"),
        }
    ).withColumn("needed", greatest(lit(min_shared), ceil(col("size") * min_share)))
    may_stop_here = 2 * col("wider") <= col("needed")
    return counted.groupBy("item", "size", "needed").agg(
        format_string(
            "%012x%016x%016x", "size", bit_xor("upper"), bit_xor("lower")
        ).alias("node"),
        F.min(when(may_stop_here, col("width"))).alias("widest_searched"),
        F.max(when(may_stop_here, col("wider"))).alias("skipped"),
    )


def _reduce_baskets(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """The distinct baskets of two or more `nodes`, smallest node first, with their `weight`."""
    searched = col("width") <= col("widest_searched")
    entry = struct("node", "needed", "skipped", searched.alias("searched"))
    # This gathers no more than the one input row that the basket came in.
    nodes = sort_array(collect_set(entry)).alias("nodes")
    baskets = (
        lookup_join(entries, profiles, "item")
        .groupBy("basket")
        .agg(nodes)
        .filter(size("nodes") > 1)
    )
    return baskets.groupBy("nodes").agg(
        F.min("basket").alias("basket"), count("*").alias("weight")
    )


def _find_linked_pairs(baskets: DataFrame) -> DataFrame:
    """Every linked pair, as the smaller `node` and its `partner`."""
    piece_starts = sequence(lit(0), size("nodes") - 1, lit(NODES_PER_CHUNK))
    pieces = baskets.withColumn("start", explode(piece_starts))
    pieces = pieces.repartition(
        shuffle_partitions(baskets.sparkSession), "basket", "start"
    )
    own_nodes = F.slice("nodes", col("start") + 1, NODES_PER_CHUNK)
    searchers = pieces.select(
        "*", posexplode(own_nodes).alias("index", "entry")
    ).select("*", "entry.*")
    larger_nodes = F.slice(
        col("nodes.node"), col("start") + col("index") + 2, size("nodes")
    )
    seen = (
        searchers.filter("searched")
        .withColumn("partner", explode(larger_nodes))
        .groupBy("node", "partner", "needed", "skipped")
        .agg(F.sum("weight").alias("shared"))
    )
    candidates = stage(
        seen.filter(col("shared") + col("skipped") >= col("needed")), "candidates"
    )

    entries = baskets.select("basket", "weight", inline("nodes"))
    pair = ["node", "partner", "needed"]
    undecided = candidates.filter(col("shared") < col("needed")).select(*pair)
    skipped = entries.filter(~col("searched")).select(
        "node", "basket", col("weight").alias("shared")
    )
    present = entries.select("basket", col("node").alias("partner"))
    confirmed = lookup_join(skipped, undecided, "node").join(
        present, ["basket", "partner"], "left_semi"
    )

    evidence = candidates.select(*pair, "shared").unionByName(
        confirmed.select(*pair, "shared")
    )
    totals = evidence.groupBy(*pair).agg(F.sum("shared").alias("shared"))
    return totals.filter(col("shared") >= col("needed"))
