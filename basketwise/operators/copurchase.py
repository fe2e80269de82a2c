"""Item co-purchase analysis. A pair's *support* is its exact number of shared buyers.

A self-join on the customer would be skewed, with one task generating all pairs for the walk-in
account. Two techniques avoid the skew while keeping counts exact:

* A pair needs ``min_support`` buyers, so at least one is outside the ``min_support - 1``
  largest baskets. Those baskets (``set_aside``) are excluded from pair generation; their counts
  are added afterwards, using bitmasks, to the pairs that other customers produced.
* The other baskets are split into tiles of bounded size and distributed across the cluster. Each
  task pre-aggregates its tiles' counts before the shuffle.

``by`` lists grouping columns, such as the month. Each group is processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.lists import coalesce_to_empty_array
from basketwise.functions.parallel import spread
from basketwise.functions.ranking import top_overall, top_per_group
from basketwise.settings import LINKS_PER_ITEM, MIN_SUPPORT
from basketwise.sources.workspace import materialize

TILE_ITEMS = 128
_MASK_BITS = 63


def largest_baskets(
    history: DataFrame, min_support: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the customers to exclude from pair generation, at most 63 per group, each with a
    unique ``bit``."""
    if min_support < 1:
        raise ValueError(f"min_support must be at least 1, got {min_support}")
    sizes = history.groupBy(*by, "customer_id").agg(F.count("*").alias("size"))
    limit = min(min_support - 1, _MASK_BITS)
    if by:
        largest = top_per_group(sizes, by, [F.desc("size"), "customer_id"], limit)
    else:
        largest = top_overall(sizes, [F.desc("size")], limit, key="customer_id")
    return largest.select(
        *by, "customer_id", F.expr("shiftleft(1L, rank - 1)").alias("bit")
    )


def basket_tiles(
    history: DataFrame, by: Sequence[str] = (), tile: int = TILE_ITEMS
) -> DataFrame:
    """Split each customer's item pairs into tiles of hashed item ids.

    A tile pairs each item in ``left`` with every item in ``right`` or, for a diagonal tile, with
    the items after it in ``diagonal``. If the history has a ``counted`` column, pairs of two
    already counted items are skipped, leaving only the incremental pairs.
    """
    is_counted = F.col("counted") if "counted" in history.columns else F.lit(False)
    # Sort so that tiles are deterministic across task retries.
    new_items, counted_items = (
        F.sort_array(F.collect_list(F.when(condition, F.xxhash64("item_id"))))
        for condition in (~is_counted, is_counted)
    )
    row, column = F.col("row"), F.col("column")
    return (
        history.groupBy(*by, "customer_id")
        .agg(
            F.concat(new_items, counted_items).alias("items"),
            F.size(new_items).alias("fresh"),
        )
        .filter((F.col("fresh") > 0) & (F.size("items") > 1))
        .withColumn("row", F.explode(F.sequence(F.lit(1), "fresh", F.lit(tile))))
        .withColumn("column", F.explode(F.sequence(row, F.size("items"), F.lit(tile))))
        .select(
            *by,
            F.hash("customer_id", row, column).alias("tile_id"),
            F.slice("items", row, F.least(F.lit(tile), F.col("fresh") - row + 1)).alias(
                "left"
            ),
            F.when(row != column, F.slice("items", column, tile)).alias("right"),
            F.when(row == column, F.slice("items", column, tile)).alias("diagonal"),
        )
    )


def count_pairs(
    history: DataFrame,
    set_aside: DataFrame,
    by: Sequence[str] = (),
    tile: int = TILE_ITEMS,
) -> DataFrame:
    """Count the shared ``buyers`` of each item pair, excluding customers in ``set_aside``. Pairs
    are keyed by hashed item ids, ``code_a`` and ``code_b``, which are far cheaper to aggregate.
    """
    flagged = history.join(F.broadcast(set_aside), [*by, "customer_id"], "left")
    tiles = basket_tiles(flagged.filter(F.col("bit").isNull()), by, tile)
    paired_items = F.coalesce("right", F.slice("diagonal", F.col("position") + 2, tile))
    return (
        spread(tiles, "tile_id")
        .select(
            *by, "right", "diagonal", F.posexplode("left").alias("position", "item")
        )
        .select(*by, "item", F.explode(paired_items).alias("partner"))
        .groupBy(
            *by,
            F.least("item", "partner").alias("code_a"),
            F.greatest("item", "partner").alias("code_b"),
        )
        .agg(F.count("*").alias("buyers"))
    )


def finalize_supports(
    counts: DataFrame,
    history: DataFrame,
    set_aside: DataFrame,
    min_support: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``set_aside`` customers to ``counts`` and return the pairs that reach
    ``min_support``, with hashes mapped back to item ids."""
    is_unique = F.count("*").over(Window.partitionBy(*by, "code")) == 1
    collision = F.raise_error(
        F.concat("item_id", F.lit(" has the same hash as another item id"))
    )
    items = (
        history.join(F.broadcast(set_aside), [*by, "customer_id"], "left")
        .groupBy(*by, "item_id")
        .agg(F.coalesce(F.bit_or("bit"), F.lit(0)).alias("mask"))
        .withColumn("code", F.xxhash64("item_id"))
        .withColumn("mask", F.when(is_unique, F.col("mask")).otherwise(collision))
    )
    for side in "ab":
        renames = {
            "code": f"code_{side}",
            "item_id": f"item_{side}",
            "mask": f"mask_{side}",
        }
        counts = counts.join(items.withColumnsRenamed(renames), [*by, f"code_{side}"])
    support = F.col("buyers") + F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    return counts.filter(support >= min_support).select(
        *by,
        F.least("item_a", "item_b").alias("item_a"),
        F.greatest("item_a", "item_b").alias("item_b"),
        support.alias("support"),
    )


def pair_supports(
    history: DataFrame,
    min_support: int = MIN_SUPPORT,
    by: Sequence[str] = (),
    tile: int = TILE_ITEMS,
) -> DataFrame:
    """Return every pair ``item_a`` < ``item_b`` whose ``support`` is at least ``min_support``."""
    history = history.select(*by, "customer_id", "item_id")
    set_aside = largest_baskets(history, min_support, by)
    counts = count_pairs(history, set_aside, by, tile)
    return finalize_supports(counts, history, set_aside, min_support, by)


def strongest_links(
    supports: DataFrame, links_per_item: int = LINKS_PER_ITEM, by: Sequence[str] = ()
) -> DataFrame:
    """Return each item's top links: ``item_id_source``, ``rank``, ``item_id_rec``, ``support``."""
    directions = [
        F.struct(
            F.col(source).alias("item_id_source"), F.col(target).alias("item_id_rec")
        )
        for source, target in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    directed_pairs = supports.select(*by, F.inline(F.array(*directions)), "support")
    links = top_per_group(
        directed_pairs,
        [*by, "item_id_source"],
        [F.desc("support"), "item_id_rec"],
        links_per_item,
    )
    return links.select(*by, "item_id_source", "rank", "item_id_rec", "support")


def outgoing_links(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build an adjacency list: one row per source ``item_id`` with an array of its ``links``.

    The result is materialized because Spark can split a popular item's skewed partition in a
    shuffle join only if the other side has no aggregation.
    """
    link = F.struct(F.col("item_id_rec").alias("item_id"), "rank", "support")
    by_source = links.groupBy(*by, F.col("item_id_source").alias("item_id"))
    return materialize(by_source.agg(F.collect_list(link).alias("links")))


def expand_history_links(
    history: DataFrame, adjacency: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return a row per outgoing link of each purchased item, with the linked item as ``item_id``,
    plus a row for the purchased item itself with a null ``rank`` and ``support``.

    The output stays partitioned by customer, so grouping by customer needs no shuffle. The
    partition count is chosen to bound the number of rows per partition after expansion.
    """
    max_links = adjacency.agg(F.max(F.size("links"))).first()[0] or 0
    max_rows = history.count() * (max_links + 1)
    self_link = F.struct(
        "item_id", F.lit(None).alias("rank"), F.lit(None).alias("support")
    )
    return (
        spread(
            history.select(*by, "customer_id", "item_id"),
            *by,
            "customer_id",
            work=max_rows,
        )
        .join(adjacency, [*by, "item_id"], "left")
        .select(
            *by,
            "customer_id",
            F.inline(F.concat(coalesce_to_empty_array("links"), F.array(self_link))),
        )
    )


def bought_together(
    history: DataFrame, adjacency: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the items linked to any of a customer's purchases, with the highest link ``support``
    and an ``already_bought`` flag."""
    return (
        expand_history_links(history, adjacency, by)
        .groupBy(*by, "customer_id", "item_id")
        .agg(
            F.max("support").alias("support"),
            F.bool_or(F.isnull("support")).alias("already_bought"),
        )
        .filter(F.col("support").isNotNull())
    )
