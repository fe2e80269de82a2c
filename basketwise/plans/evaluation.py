"""Offline evaluation jobs for recommendations, submissions, candidate sources and settings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import run_concurrently
from basketwise.operators import diagnostics, evaluation, monthly
from basketwise.operators.copurchase import bought_together
from basketwise.operators.features import with_features
from basketwise.operators.history import customer_items, monthly_items
from basketwise.operators.popularity import limit_popular_items, item_sales
from basketwise.periods import CUTOFFS, Cutoffs
from basketwise.plans.reporting import save_report
from basketwise.plans.serving import (
    link_boosted_lists,
    popular_pool_lists,
    selector_lists,
)
from basketwise.plans.shop import Shop
from basketwise.settings import (
    AS_OF,
    POPULAR_CANDIDATES,
    TOP_K,
    TRIED_LINK_COUNTS,
    TRIED_SUPPORTS,
    CandidateBudget,
)
from basketwise.sources import submission
from basketwise.sources.tables import Data, read_table
from basketwise.sources.versions import publish
from basketwise.sources.warm_lists import parse_lists
from basketwise.sources.workspace import materialize, output_folder


def _load_targets(spark: SparkSession, data_dir: Data, cutoffs: Cutoffs) -> DataFrame:
    history_df = customer_items(read_table(spark, data_dir, "purchases"), cutoffs.val)
    return evaluation.enrich_targets(
        read_table(spark, data_dir, "ground_truth"), history_df
    )


def _load_segmented_targets(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs
) -> DataFrame:
    warm_lists_df = parse_lists(read_table(spark, data_dir, "prior_rec_files")).filter(
        F.size("items") > 0
    )
    return evaluation.with_segment(
        _load_targets(spark, data_dir, cutoffs), warm_lists_df
    )


def _load_parsed_submission(spark: SparkSession, data_dir: Data) -> DataFrame:
    return submission.parse_lines(read_table(spark, data_dir, "prior_submission"))


def _load_submission_rows(spark: SparkSession, data_dir: Data) -> DataFrame:
    return submission.submission_rows(
        submission.get_latest_records(_load_parsed_submission(spark, data_dir))
    )


def target_segments(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Segment target customers as warm (stored list), semi-cold (history only) or pure-cold."""
    return _load_segmented_targets(spark, data_dir, cutoffs).select(
        "customer_id",
        F.size("truth").cast("bigint").alias("truth_items"),
        "has_list",
        "has_history",
        "segment",
    )


def customer_precision(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS, k: int = TOP_K
) -> DataFrame:
    """Compute the submission's precision@k per target customer, for error analysis."""
    scored_df = evaluation.score_targets(
        _load_targets(spark, data_dir, cutoffs),
        _load_submission_rows(spark, data_dir),
        k,
    )
    precision = (F.col("hits") / k).alias(f"p_at_{k}")
    count_cols = ("relevant", "predicted", "hits")
    return scored_df.select("customer_id", "repurchase_only", *count_cols, precision)


def submission_precision_by_segment(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS, k: int = TOP_K
) -> DataFrame:
    """Compute submission precision@k per segment, with and without repurchase-only customers."""
    targets_df = _load_segmented_targets(spark, data_dir, cutoffs)
    return evaluation.precision_by_segment(
        targets_df, _load_submission_rows(spark, data_dir), k
    )


def target_outcomes(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    k: int = TOP_K,
) -> DataFrame:
    """Return each target customer's segment, submitted list and precision@k.

    Also writes the ``precision_by_segment`` report.
    """
    latest_records_df = submission.get_latest_records(
        _load_parsed_submission(spark, data_dir)
    )
    targets_df = _load_segmented_targets(spark, data_dir, cutoffs)
    targets_df = materialize(targets_df.join(latest_records_df, "customer_id", "left"))
    ranked_df = submission.submission_rows(targets_df)
    report_df = evaluation.precision_by_segment(targets_df, ranked_df, k)
    save_report(report_df, output_folder(spark, output_dir), "precision_by_segment")
    output_cols = (
        "customer_id",
        "segment",
        "prediction",
        "repurchase_only",
        "relevant",
        "hits",
    )
    precision = (F.col("hits") / k).alias(f"p_at_{k}")
    return evaluation.score_targets(targets_df, ranked_df, k).select(
        *output_cols, precision
    )


def warm_list_precision(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    k: int = TOP_K,
) -> DataFrame:
    """Compute precision@k of the stored warm lists, with and without previously purchased items.

    Target customers missing a list or purchase history are written to ``cold_customers``.
    """
    lists_df = parse_lists(read_table(spark, data_dir, "prior_rec_files"))
    joined_df = materialize(
        evaluation.join_recommendation_lists(
            _load_targets(spark, data_dir, cutoffs), lists_df
        )
    )
    cold_customers_df = joined_df.filter(~F.col("evaluated")).select("customer_id")
    publish(cold_customers_df, f"{output_folder(spark, output_dir)}/cold_customers")
    return evaluation.list_precision(joined_df, k)


def candidate_source_precision(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare the six candidate sources by ground-truth hits for active target customers."""
    shop = Shop(spark, data_dir, cutoffs, as_of)
    selector = shop.selector
    active_targets_df, copurchase_df, _ = run_concurrently(
        spark,
        lambda: materialize(shop.targets.filter("has_history")),
        lambda: bought_together(shop.target_history, shop.links),
        selector.prepare,
    )
    personalized_sources = {
        "bought_together": copurchase_df,
        "collaborative": selector.collaborative(customers=active_targets_df),
        "content": selector.content(customers=active_targets_df),
        "reorder": selector.reorder(customers=active_targets_df),
    }
    global_sources = {
        "business": selector.business(),
        "popular": limit_popular_items(selector.popular(), POPULAR_CANDIDATES),
    }
    return diagnostics.compare_sources(
        active_targets_df, personalized_sources, global_sources
    )


def candidate_budget_recall(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    totals: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Compute recall against the ground truth for each candidate budget."""
    shop = Shop(
        spark, data_dir, cutoffs, as_of, [CandidateBudget(total) for total in totals]
    )
    targets_df = evaluation.collect_ground_truth(shop.ground_truth)
    return diagnostics.recall_by_budget(
        targets_df, shop.offers, shop.selector.items, totals
    )


def cold_list_period_comparison(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS, k: int = TOP_K
) -> DataFrame:
    """Compare precision@k of each split's best sellers for targets with no purchase history."""
    purchases_df = read_table(spark, data_dir, "purchases")
    return diagnostics.compare_cold_start_lists(
        _load_targets(spark, data_dir, cutoffs), purchases_df, cutoffs, k
    )


def monthly_repurchase_report(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report the month-over-month repurchase rate and the number of repurchase-only customers."""
    return monthly.repurchase_by_month(
        monthly_items(read_table(spark, data_dir, "purchases"))
    )


def monthly_link_backtest(
    spark: SparkSession, data_dir: Data, k: int = TOP_K
) -> DataFrame:
    """Build co-purchase links per month and compute their precision@k on the following month."""
    return monthly.backtest_links(
        monthly_items(read_table(spark, data_dir, "purchases")), k
    )


def link_setting_sweep(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    min_supports: Sequence[int] = TRIED_SUPPORTS,
    link_counts: Sequence[int] = TRIED_LINK_COUNTS,
) -> DataFrame:
    """Evaluate each combination of minimum support and links per item against the ground truth."""
    shop = Shop(spark, data_dir, cutoffs)
    targets_df = evaluation.collect_ground_truth(shop.ground_truth)
    return diagnostics.sweep_link_settings(
        targets_df, shop.history, min_supports, link_counts
    )


def recommendation_coverage(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    model_dir: str | None = None,
) -> DataFrame:
    """Report catalog coverage of the link-boosted lists per category, alongside purchase share."""
    shop = Shop(spark, data_dir, cutoffs, model_dir=model_dir)
    sales_df = item_sales(shop.purchases, cutoffs.val)
    return diagnostics.catalog_coverage(
        link_boosted_lists(shop), sales_df, shop.catalog
    )


def recommender_head_to_head(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the three warm recommenders on the same targets with the same saved model."""
    shop = Shop(spark, data_dir, cutoffs, as_of, model_dir=model_dir)
    recommendation_dfs = run_concurrently(
        spark,
        lambda: materialize(link_boosted_lists(shop, targets_only=True)),
        lambda: materialize(popular_pool_lists(shop, targets_only=True)),
        lambda: materialize(selector_lists(shop)),
    )
    recommenders = dict(
        zip(
            ("link_boosted", "popular_pool", "selector"),
            recommendation_dfs,
            strict=True,
        )
    )
    catalog_history_df = shop.history.join(shop.catalog, "item_id", "left_semi")
    eligible_targets_df = shop.targets.join(
        catalog_history_df, "customer_id", "left_semi"
    )
    return diagnostics.compare_recommenders(eligible_targets_df, recommenders)


def missed_purchase_causes(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    model_dir: str | None = None,
    budget: CandidateBudget = CandidateBudget(),
    k: int = TOP_K,
) -> DataFrame:
    """Label each ground-truth purchase as a hit or with the reason the selector missed it."""
    shop = Shop(spark, data_dir, cutoffs, as_of, [budget], model_dir)
    ranked_candidates_df = selector_lists(shop, budget.total)
    return diagnostics.classify_truth_outcomes(
        shop.targets, ranked_candidates_df, shop.selector.history_of(None), k
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Measure feature drift between the training examples and the selector's candidates."""
    shop = Shop(spark, data_dir, cutoffs, as_of, one_scan=True)
    training_df, _ = run_concurrently(
        spark,
        lambda: shop.examples.with_features(),
        lambda: shop.prepare("offers", "target_history"),
    )
    candidates_df = shop.selector.candidates(shop.offers).select(
        "customer_id", "item_id"
    )
    serving_df = with_features(candidates_df, shop.target_history, shop.catalog)
    return diagnostics.feature_drift(training_df, serving_df)
