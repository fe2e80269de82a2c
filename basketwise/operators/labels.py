"""Build the ranker's positive (purchased) and negative (not purchased) training examples."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.lists import collect_by_rank, coalesce_to_empty_array
from basketwise.functions.parallel import spread
from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import total
from basketwise.operators.features import with_features
from basketwise.operators.history import build_baskets
from basketwise.operators.popularity import item_sales_from_counts, trending_by_category
from basketwise.settings import (
    FAVOURITES,
    FEATURES,
    MAX_ALL_ZERO_SHARE,
    NEGATIVES_PER_CUSTOMER,
)
from basketwise.sources.workspace import materialize


def positive_examples(history: DataFrame) -> DataFrame:
    """Return every customer-item pair in the history with label 1."""
    return history.select("customer_id", "item_id", F.lit(1).alias("label"))


def top_categories(
    history: DataFrame, catalog: DataFrame, limit: int = FAVOURITES
) -> DataFrame:
    """Return each customer's most purchased categories. Null is ranked as its own category."""
    counts = (
        spread(
            history.select("customer_id", "item_id", "purchase_count"), "customer_id"
        )
        .join(catalog.select("item_id", "category"), "item_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("purchase_count").alias("purchase_count"))
    )
    order = [F.desc("purchase_count"), F.asc_nulls_last("category")]
    ranked = top_per_group(counts, ["customer_id"], order, limit)
    return ranked.select("customer_id", "rank", "category", "purchase_count")


def negatives(
    favourites: DataFrame,
    trending: DataFrame,
    excluded: DataFrame,
    limit: int = NEGATIVES_PER_CUSTOMER,
) -> DataFrame:
    """Return negative examples (label 0): the first ``limit`` trending items of each customer's
    favourite categories, in category rank order, skipping the ``excluded`` pairs."""
    category_items = materialize(
        trending.groupBy("category").agg(collect_by_rank().alias("shelf"))
    )
    candidates = (
        favourites.join(category_items, "category")
        .groupBy("customer_id")
        .agg(F.flatten(collect_by_rank("shelf")).alias("offered"))
        .join(build_baskets(excluded), "customer_id", "left")
        .withColumn("bought", coalesce_to_empty_array("bought"))
    )
    # Each purchased item removes at most one candidate, so nothing past this slice is needed.
    top_candidates = F.slice("offered", 1, F.size("bought") + limit)
    unpurchased = F.filter(
        top_candidates, lambda item: ~F.array_contains("bought", item)
    )
    return candidates.select(
        "customer_id",
        F.explode(F.slice(unpurchased, 1, limit)).alias("item_id"),
        F.lit(0).alias("label"),
    )


class Examples:
    """Build training examples from materialized purchase ``aggregates``.

    Rows flagged as ``labelled`` supply the labels; the earlier rows supply the features.
    """

    def __init__(self, aggregates: DataFrame, catalog: DataFrame):
        self._known = aggregates.filter(F.col("customer_id").isNotNull())
        self._earlier = self._known.filter(~F.col("labelled"))
        self._earlier_sales = item_sales_from_counts(
            aggregates.filter(~F.col("labelled"))
        )
        self._catalog = catalog

    def negatives(self, limit: int = NEGATIVES_PER_CUSTOMER) -> DataFrame:
        favourites = top_categories(self._earlier, self._catalog)
        trending = trending_by_category(self._earlier_sales, self._catalog)
        return negatives(favourites, trending, self._known, limit)

    def with_features(
        self, negatives_per_customer: int = NEGATIVES_PER_CUSTOMER
    ) -> DataFrame:
        """Return positives and negatives: ``customer_id``, ``item_id``, features and ``label``."""
        positives = spread(
            positive_examples(self._known.filter("labelled")), "customer_id"
        )
        pairs = positives.unionByName(self.negatives(negatives_per_customer))
        examples = with_features(pairs, self._earlier, self._catalog)
        return examples.select("customer_id", "item_id", *FEATURES, "label")


def feature_density(
    training: DataFrame, max_share: float = MAX_ALL_ZERO_SHARE
) -> DataFrame:
    """Return a one-row sparsity report with the counts and shares of zero-valued features.

    ``too_sparse`` is true when the share of all-zero examples exceeds ``max_share``.
    """
    is_zero = {
        feature.replace("_cnt", "_zero"): F.col(feature) == 0 for feature in FEATURES
    }
    conditions = {"all_zero": reduce(and_, is_zero.values()), **is_zero}
    weight = F.col("weight") if "weight" in training.columns else F.lit(1)
    counts = training.agg(
        total(weight).alias("total_rows"),
        *[
            total(weight, condition).alias(name)
            for name, condition in conditions.items()
        ],
    )
    shares = {f"{name}_share": F.try_divide(name, "total_rows") for name in conditions}
    too_sparse = F.coalesce(F.col("all_zero_share") > max_share, F.lit(False))
    return counts.withColumns(shares).withColumn("too_sparse", too_sparse)
