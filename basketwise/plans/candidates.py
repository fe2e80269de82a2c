"""Candidate generation jobs, which select the items to score for each customer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise import settings
from basketwise.functions.parallel import run_concurrently
from basketwise.functions.reports import build_report_rows, total, union_all
from basketwise.operators import factors, strategies
from basketwise.operators.copurchase import bought_together
from basketwise.operators.evaluation import (
    hit_count,
    collect_ground_truth,
    with_item_list,
)
from basketwise.operators.features import with_features
from basketwise.operators.history import customer_items
from basketwise.operators.recommend import build_link_candidate_pool
from basketwise.operators.selector import LOOKUPS
from basketwise.periods import CUTOFFS, Cutoffs, Period
from basketwise.plans.reporting import log_rows
from basketwise.plans.shop import SERVING_HISTORY, Shop
from basketwise.settings import AS_OF, CandidateBudget
from basketwise.sources.tables import Data, read_table
from basketwise.sources.versions import publish, publish_tables
from basketwise.sources.workspace import materialize, output_folder, scratch_scope


def bought_together_candidates(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Return all bought-together items linked to each customer's purchases."""
    shop = Shop(spark, data_dir, cutoffs)
    return bought_together(shop.history, shop.links)


def link_candidate_pool(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Combine the best sellers with each active customer's bought-together items."""
    shop = Shop(spark, data_dir, cutoffs).prepare("links", "best_sellers")
    return build_link_candidate_pool(
        shop.history, shop.catalog, shop.best_sellers, shop.links
    )


def collaborative_candidates(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    limit: int = settings.COLLABORATIVE_CANDIDATES,
) -> DataFrame:
    """Return popular unpurchased items that are successors of, or similar to, each customer's
    ten latest items."""
    return Shop(spark, data_dir, cutoffs).selector.collaborative(limit)


def content_candidates(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    limit: int = settings.CONTENT_CANDIDATES,
) -> DataFrame:
    """Return popular unpurchased items in each customer's top brands and categories that fall
    within their price band."""
    return Shop(spark, data_dir, cutoffs).selector.content(limit)


def reorder_candidates(
    spark: SparkSession,
    data_dir: Data,
    period: Period = CUTOFFS.since_hist,
    limit: int = settings.REORDER_CANDIDATES,
) -> DataFrame:
    """Return each customer's repeat items, falling back to their latest purchases."""
    history = customer_items(read_table(spark, data_dir, "purchases"), period)
    return strategies.reorder_items(history, limit)


def unified_candidates(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    budget: CandidateBudget = CandidateBudget(),
) -> DataFrame:
    """Allocate the candidate budget across the five strategies for each active target customer."""
    shop = Shop(spark, data_dir, cutoffs, as_of, [budget])
    return shop.selector.candidates(shop.offers).drop("budget")


def candidate_features(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Add the three count features from the serving period to the selector's candidates."""
    shop = Shop(spark, data_dir, cutoffs, as_of).prepare("offers", "target_history")
    pairs = shop.selector.candidates(shop.offers).select("customer_id", "item_id")
    return with_features(pairs, shop.target_history, shop.catalog)


def selector_lookup_build(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Atomically replace the selector's seven lookup tables and return their row and key counts.

    Also publishes the other tables that ``selector_recommendations`` needs to run without
    reading purchases.
    """
    shop = Shop(spark, data_dir, cutoffs, as_of)
    with scratch_scope(spark):
        lookups, history = run_concurrently(
            spark, shop.selector.lookups, lambda: shop.history
        )
        output_path = f"{output_folder(spark, output_dir)}/lookups"
        published = publish_tables(lookups | {SERVING_HISTORY: history}, output_path)
    published_lookups = {name: published[name] for name in LOOKUPS}
    keys = union_all(
        table.select(
            F.lit(name).alias("lookup"),
            F.col("customer_id" if "customer_id" in table.columns else "item_id")
            .cast("string")
            .alias("key"),
        )
        for name, table in published_lookups.items()
    )
    report_rows = [
        {
            "lookup_name": name,
            "row_count": total("count", F.col("lookup") == name),
            "key_count": F.count_if(F.col("lookup") == name),
        }
        for name in published_lookups
    ]
    return build_report_rows(keys.groupBy("lookup", "key").count(), report_rows)


def latent_factor_candidates(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    period: Period = CUTOFFS.since_hist,
    limit: int = settings.COLLABORATIVE_CANDIDATES,
) -> DataFrame:
    """Fit and save ALS customer and item factors, and return the top-scoring unpurchased items.

    The target customers' later purchases are used only to log the hit count.
    """
    shop = Shop(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    history = materialize(customer_items(shop.purchases, period))
    fitted = factors.fit_als_factors(history)
    vectors = factors.LatentFactors(
        **publish_tables(fitted._asdict(), f"{output_path}/vectors")
    )
    top_items = factors.recommend_unpurchased_items(vectors, history, limit)
    candidates = publish(top_items, f"{output_path}/factor_candidates")
    targets = with_item_list(
        collect_ground_truth(shop.ground_truth), candidates, "proposed"
    )
    log_rows(
        "latent factors",
        targets.agg(total(hit_count("proposed", "truth")).alias("hits")),
    )
    return candidates
