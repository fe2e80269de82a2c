"""Generate recommendations: candidate pools, scoring and the cold-start fallback.

``outgoing`` is always a co-purchase table produced by ``copurchase.outgoing_links``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.lists import collect_as_scalar_array, unpivot_columns
from basketwise.functions.parallel import spread
from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import union_all
from basketwise.operators.copurchase import bought_together
from basketwise.operators.history import collect_basket_with_counts
from basketwise.operators.ranker import Ranker
from basketwise.operators.selector import STRATEGIES
from basketwise.settings import COLD_POOL_SIZE, LINK_BONUS, TOP_K


def _build_customer_pools(
    history: DataFrame,
    catalog: DataFrame,
    best_sellers: DataFrame,
    outgoing: DataFrame | None,
) -> DataFrame:
    """Return one row per customer who bought a catalog item, with their ``basket``, the best
    ``sellers`` and, if ``outgoing`` is given, co-purchased items as ``partners``."""
    catalog_items = catalog.select("item_id", F.lit(True).alias("catalogued"))
    joined = spread(history, "customer_id").join(catalog_items, "item_id", "left")
    agg_exprs = [collect_basket_with_counts()]
    if outgoing is not None:
        linked_items = outgoing.select(
            "item_id", F.col("links.item_id").alias("partners")
        )
        joined = joined.join(linked_items, "item_id", "left")
        agg_exprs.append(
            F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners")
        )
    customers = joined.groupBy("customer_id").agg(
        F.bool_or("catalogued").alias("served"), *agg_exprs
    )
    return customers.filter("served").withColumn(
        "sellers", collect_as_scalar_array(best_sellers)
    )


def build_link_candidate_pool(
    history: DataFrame, catalog: DataFrame, best_sellers: DataFrame, outgoing: DataFrame
) -> DataFrame:
    """Return best sellers (``popular``) and co-purchased items (``linked``) per active customer."""
    items_by_origin = {
        "both": F.array_intersect("sellers", "partners"),
        "link": F.array_except("partners", "sellers"),
        "seller": F.array_except("sellers", "partners"),
    }
    return (
        _build_customer_pools(history, catalog, best_sellers, outgoing)
        .select("customer_id", unpivot_columns("origin", "items", items_by_origin))
        .select(
            "customer_id",
            F.explode("items").alias("item_id"),
            (F.col("origin") != "seller").alias("linked"),
            (F.col("origin") != "link").alias("popular"),
        )
    )


def recommend_from_pool(
    history: DataFrame,
    catalog: DataFrame,
    best_sellers: DataFrame,
    ranker: Ranker,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend the unpurchased best sellers that each active customer is most likely to buy."""
    pools = _build_customer_pools(history, catalog, best_sellers, None)
    return ranker.best(pools, {"sellers": 0.0}, catalog, k, unbought_only=True).drop(
        "source"
    )


def recommend_with_links(
    history: DataFrame,
    catalog: DataFrame,
    best_sellers: DataFrame,
    outgoing: DataFrame,
    ranker: Ranker,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend the top unpurchased items from :func:`build_link_candidate_pool`.

    ``linked`` items get a bonus that outweighs any probability, so best sellers are scored only
    for customers with fewer than ``k`` linked items.
    """
    unlinked = F.when(F.size("linked") < k, F.array_except("sellers", "partners"))
    candidates = (
        _build_customer_pools(history, catalog, best_sellers, outgoing)
        .withColumn("linked", F.array_except("partners", "basket.item_id"))
        .withColumn("unlinked", unlinked)
    )
    bonuses = {"linked": LINK_BONUS, "unlinked": 0.0}
    return ranker.best(candidates, bonuses, catalog, k, unbought_only=True).select(
        "customer_id",
        "rank",
        "item_id",
        (F.col("source") == "linked").alias("linked"),
        "score",
    )


def recommend_from_candidates(
    candidates: DataFrame,
    history: DataFrame,
    items: DataFrame,
    ranker: Ranker,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend the selector's top candidates, including repurchases, with their ``strategy``."""
    baskets = history.groupBy("customer_id").agg(collect_basket_with_counts())
    with_baskets = candidates.join(baskets, "customer_id", "left")
    ranked = ranker.best(
        with_baskets, dict.fromkeys(STRATEGIES, 0.0), items, k, key="place"
    )
    return ranked.withColumnRenamed("source", "strategy")


def recommend_cold_start(
    customers: DataFrame,
    history: DataFrame,
    outgoing: DataFrame,
    best_sellers: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Return rule-based recommendations: ``customer_id``, ``rank``, ``item_id`` and ``source``.

    Customers with a history get their past purchases, latest first ('repurchase'), followed by
    co-purchased items by descending support ('linked'). All others get best sellers ('popular').
    """
    customers = customers.select("customer_id")
    customer_history = history.join(customers, "customer_id", "left_semi")
    linked = bought_together(customer_history, outgoing).filter(
        ~F.col("already_bought")
    )
    personalised = top_per_group(
        union_all(
            [
                customer_history.select("customer_id", "item_id", "last_date"),
                linked.select("customer_id", "item_id", "support"),
            ]
        ),
        ["customer_id"],
        [F.desc_nulls_last("last_date"), F.desc("support"), "item_id"],
        limit,
    )
    source = F.when(F.col("last_date").isNotNull(), "repurchase").otherwise("linked")
    customers_without_history = customers.join(history, "customer_id", "left_anti")
    return personalised.select(
        "customer_id", "rank", "item_id", source.alias("source")
    ).unionByName(popular_fallback(customers_without_history, best_sellers, limit))


def popular_fallback(
    customers: DataFrame, best_sellers: DataFrame, limit: int | None = None
) -> DataFrame:
    """Recommend the same top-ranked best sellers to every customer."""
    num_items = COLD_POOL_SIZE if limit is None else min(limit, COLD_POOL_SIZE)
    return (
        spread(customers.select("customer_id"), "customer_id")
        .withColumn(
            "sellers",
            collect_as_scalar_array(best_sellers.filter(F.col("rank") <= num_items)),
        )
        .select("customer_id", F.posexplode("sellers").alias("position", "item_id"))
        .select(
            "customer_id",
            (F.col("position") + 1).alias("rank"),
            "item_id",
            F.lit("popular").alias("source"),
        )
    )
