"""Jobs that derive item-to-item relationships from customer purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import graph
from basketwise.operators.copurchase import pair_supports, strongest_links
from basketwise.operators.history import customer_items
from basketwise.operators.stores import LinkStore, link_changes
from basketwise.operators.transitions import (
    best_successors,
    count_transitions,
    purchase_events,
)
from basketwise.periods import CUTOFFS, Period
from basketwise.settings import LINKS_PER_ITEM, MIN_SUPPORT
from basketwise.sources.tables import Data, read_table
from basketwise.sources.workspace import materialize, output_folder


def copurchase_pairs(
    spark: SparkSession,
    data_dir: Data,
    period: Period = CUTOFFS.val,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Find item pairs co-purchased by at least ``min_support`` customers in the period."""
    history = customer_items(read_table(spark, data_dir, "purchases"), period)
    return pair_supports(
        materialize(history.select("customer_id", "item_id")), min_support
    )


def item_links(
    spark: SparkSession,
    data_dir: Data,
    period: Period = CUTOFFS.val,
    min_support: int = MIN_SUPPORT,
    links_per_item: int = LINKS_PER_ITEM,
) -> DataFrame:
    """Build the table of each item's top co-purchase links, ranked by support."""
    return strongest_links(
        copurchase_pairs(spark, data_dir, period, min_support), links_per_item
    )


def incremental_item_links(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    period: Period = CUTOFFS.val,
    built_until: date = date(2024, 12, 24),
) -> DataFrame:
    """Store links for chunks up to ``built_until``, merge later chunks, and compare the versions.

    If the store already has the earlier links, their purchases are not read again.
    """
    purchases = read_table(spark, data_dir, "purchases")
    store = LinkStore(spark, f"{output_folder(spark, output_dir)}/link_store", period)
    chunk_date = F.col("chunk_date")
    if store.links_until(built_until) is None:
        store.fold_in(
            purchases.filter(chunk_date.isNull() | (chunk_date <= built_until)),
            built_until,
        )
    previous_links = store.links_until(built_until)
    store.fold_in(purchases.filter(chunk_date > built_until))
    return link_changes(previous_links, store.links())


def item_link_clusters(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.val
) -> DataFrame:
    """Cluster items into connected components over bidirectional links."""
    return graph.link_clusters(materialize(item_links(spark, data_dir, period)))


def multi_hop_item_links(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.val, max_hops: int = 3
) -> DataFrame:
    """Extend the co-purchase links with items reachable within ``max_hops`` hops."""
    return graph.reachable_items(
        materialize(item_links(spark, data_dir, period)), max_hops
    )


def next_item_transitions(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Count item-to-item transitions between customers' consecutive purchases."""
    return count_transitions(
        purchase_events(read_table(spark, data_dir, "purchases"), period)
    )


def top_successors(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Return the 50 most frequent successors of each item."""
    return best_successors(next_item_transitions(spark, data_dir, period))


def transition_pagerank(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Compute each item's PageRank on the next-item transition graph."""
    return graph.page_rank(next_item_transitions(spark, data_dir, period))
