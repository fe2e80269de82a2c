"""Low-cost statistics over the full purchase history, using sketches and pruning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.lists import unpivot_columns
from basketwise.functions.times import month_start
from basketwise.operators.copurchase import pair_supports
from basketwise.operators.history import bought
from basketwise.operators.popularity import with_popularity_score
from basketwise.periods import ALL_TIME
from basketwise.settings import FEATURES, MIN_SUPPORT
from basketwise.sources.workspace import materialize

# 2 ** 14 registers or entries give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def estimate_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate item popularity with HyperLogLog buyer counts, so only sketches are shuffled."""
    row_count = F.count("*")
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", _SKETCH_BITS))
    item_stats = (
        bought(purchases, ALL_TIME)
        .groupBy("item_id")
        .agg(
            row_count.alias("purchase_count"),
            F.least(buyers, row_count).alias("unique_buyers"),
        )
    )
    return with_popularity_score(item_stats.join(catalog.select("item_id"), "item_id"))


def estimate_month_overlap(purchases: DataFrame) -> DataFrame:
    """Estimate customer counts and overlap for each pair of months using theta sketches."""
    sketches = materialize(
        purchases.dropna(subset=["customer_id", "created_date"])
        .groupBy(month_start("created_date").alias("month"))
        .agg(F.theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
        .withColumn("customers", F.theta_sketch_estimate("sketch"))
    )
    left, right = (
        sketches.toDF(*[f"{c}_{side}" for c in sketches.columns]) for side in "ab"
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return (
        left.withColumn("months", sketches.agg(F.collect_list("month")).scalar())
        .withColumn("month_b", F.explode("months"))
        .filter(F.col("month_a") < F.col("month_b"))
        .join(right, "month_b")
        .withColumn("shared_customers", F.least(overlap, "customers_a", "customers_b"))
        .select("month_a", "month_b", "customers_a", "customers_b", "shared_customers")
    )


def frequent_pairs(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the item pairs purchased by at least ``min_share`` of all customers.

    By the Apriori property, both items of a frequent pair are also frequent (Agrawal and Srikant,
    1994). Pruning infrequent items first leaves few enough pairs to count exactly.
    """
    history = materialize(history.select("customer_id", "item_id"))
    num_customers = history.select("customer_id").distinct().count()
    threshold = max(MIN_SUPPORT, math.ceil(round(min_share * num_customers, 6)))
    frequent = materialize(
        history.groupBy("item_id").count().filter(F.col("count") >= threshold)
    )
    return pair_supports(history.join(frequent, "item_id", "left_semi"), threshold)


def feature_percentiles(training: DataFrame) -> DataFrame:
    """Approximate percentiles 1 to 99 of each feature using mergeable quantile summaries."""
    fractions = [pct / 100 for pct in range(1, 100)]
    quantiles = training.agg(
        *[
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
            for name in FEATURES
        ]
    )
    return (
        quantiles.select(
            unpivot_columns("feature", "cuts", {name: F.col(name) for name in FEATURES})
        )
        .select("feature", F.posexplode("cuts").alias("position", "cut_value"))
        .select("feature", (F.col("position") + 1).alias("pct"), "cut_value")
    )
