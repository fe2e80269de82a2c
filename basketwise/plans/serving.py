"""Jobs that generate recommendations from a saved model and stored lists."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import run_concurrently
from basketwise.operators import recommend
from basketwise.operators.features import with_features
from basketwise.operators.history import customer_items
from basketwise.operators.stores import ListStore
from basketwise.periods import CUTOFFS, Cutoffs
from basketwise.plans.reporting import log_rows
from basketwise.plans.shop import Shop
from basketwise.settings import AS_OF, SUBMISSION_ITEMS, TOP_K
from basketwise.sources.submission import publish_submission, to_submission
from basketwise.sources.tables import Data
from basketwise.sources.versions import new_version, publish
from basketwise.sources.warm_lists import list_rows, parse_lists, write_list_files
from basketwise.sources.workspace import (
    materialize_and_clean_up,
    materialize,
    output_folder,
)

log = logging.getLogger(__name__)


def link_boosted_lists(
    shop: Shop, k: int = TOP_K, targets_only: bool = False
) -> DataFrame:
    """Build link-boosted lists with the saved model for all active customers or only targets."""
    shop.prepare("links", "best_sellers", "ranker")
    history = shop.target_history if targets_only else shop.history
    item_tables = shop.catalog, shop.best_sellers, shop.links
    return recommend.recommend_with_links(history, *item_tables, shop.ranker, k)


def popular_pool_lists(
    shop: Shop, k: int = TOP_K, targets_only: bool = False
) -> DataFrame:
    """Rank best sellers with the saved model for all active customers or only targets."""
    shop.prepare("history", "best_sellers", "ranker")
    history = shop.target_history if targets_only else shop.history
    return recommend.recommend_from_pool(
        history, shop.catalog, shop.best_sellers, shop.ranker, k
    )


def selector_lists(shop: Shop, k: int = TOP_K) -> DataFrame:
    """Rank the selector's candidates with the saved model for each active target customer."""
    shop.prepare("offers", "history", "ranker")
    items = shop.selector.items
    return recommend.recommend_from_candidates(
        shop.offers, shop.history, items, shop.ranker, k
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every customer-item pair in the stored warm lists with a saved model."""
    shop = Shop(spark, data_dir, model_dir=model_dir)
    pairs = parse_lists(shop.table("prior_rec_files")).select(
        "customer_id", F.explode(F.array_distinct("items")).alias("item_id")
    )
    features = with_features(
        pairs, customer_items(shop.purchases, cutoffs.val), shop.catalog
    )
    return features.withColumn("probability", shop.ranker.probability())


def link_boosted_recommendations(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    model_dir: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Publish each active customer's top ``k`` unpurchased items, with co-purchase links first."""
    recs = link_boosted_lists(Shop(spark, data_dir, cutoffs, model_dir=model_dir), k)
    return publish(recs, f"{output_folder(spark, output_dir)}/recommendations")


def popular_pool_recommendations(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    model_dir: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Publish each active customer's top ``k`` unpurchased best sellers by purchase probability."""
    recs = popular_pool_lists(Shop(spark, data_dir, cutoffs, model_dir=model_dir), k)
    published = publish(
        recs, f"{output_folder(spark, output_dir)}/pool_recommendations"
    )
    log.info("served %d customers", published.filter(F.col("rank") == 1).count())
    return published


def selector_recommendations(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    model_dir: str | None = None,
    k: int = TOP_K,
    lookups_dir: str | None = None,
) -> DataFrame:
    """Write each active target customer's top ``k`` selector candidates as JSON lists.

    If ``lookups_dir`` points to the output of ``selector_lookup_build``, no purchases are read
    and the lookups' cutoffs apply.
    """
    shop = Shop(
        spark, data_dir, cutoffs, as_of, model_dir=model_dir, lookups_dir=lookups_dir
    )
    recs = materialize_and_clean_up(spark, lambda: selector_lists(shop, k))
    with new_version(
        spark, f"{output_folder(spark, output_dir)}/selector_lists"
    ) as path:
        write_list_files(recs, path)
    return recs


def _targets_with_stored_lists(shop: Shop) -> DataFrame:
    """Join targets to stored ``items``, flag non-empty lists as ``warm``, and log group counts."""
    targets = materialize(
        shop.ground_truth.select("customer_id")
        .join(parse_lists(shop.table("prior_rec_files")), "customer_id", "left")
        .withColumn("warm", F.coalesce(F.array_size("items") > 0, F.lit(False)))
    )
    count_exprs = F.count_if("warm").alias("warm"), F.count_if(~F.col("warm")).alias(
        "cold"
    )
    log_rows("targets", targets.agg(*count_exprs))
    return targets


def _stored_and_cold_lists(
    shop: Shop, limit: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return warm targets with their stored ``items``, and ranked fallbacks for cold targets."""
    targets, _ = run_concurrently(
        shop.spark,
        lambda: _targets_with_stored_lists(shop),
        lambda: shop.prepare("links", "best_sellers"),
    )
    cold = targets.filter(~F.col("warm"))
    fallback = recommend.recommend_cold_start(
        cold, shop.history, shop.links, shop.best_sellers, limit
    )
    return targets.filter("warm"), fallback


def cold_start_recommendations(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Recommend items to target customers who have no stored list.

    Uses their past purchases and linked items, falling back to best sellers if there are none.
    """
    _, cold_recs = _stored_and_cold_lists(Shop(spark, data_dir, cutoffs), limit=None)
    return cold_recs


def submission_export(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    limit: int = SUBMISSION_ITEMS,
) -> DataFrame:
    """Write the submission from stored warm lists and cold-start fallbacks, and read it back."""
    stored_lists, cold_recs = _stored_and_cold_lists(
        Shop(spark, data_dir, cutoffs), limit
    )
    warm_lists = stored_lists.withColumn(
        "items", F.slice(F.array_distinct("items"), 1, limit)
    )
    records = to_submission(list_rows(warm_lists).unionByName(cold_recs.drop("source")))
    return publish_submission(records, f"{output_folder(spark, output_dir)}/submission")


def recommendation_store_upsert(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert link-boosted lists into the list store, seeding a new store with imported lists."""
    shop = Shop(spark, data_dir, cutoffs, model_dir=model_dir)
    store = ListStore(spark, f"{output_folder(spark, output_dir)}/list_store")
    if store.is_new():
        store.merge(list_rows(parse_lists(shop.table("prior_rec_files"))))
    store.merge(link_boosted_lists(shop))
    return store.read()
