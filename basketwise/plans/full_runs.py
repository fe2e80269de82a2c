"""End-to-end pipelines for both recommenders, from raw purchases to an evaluated submission."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import run_concurrently, sized_for
from basketwise.functions.reports import union_all
from basketwise.operators import evaluation, ranker
from basketwise.operators.diagnostics import backtest_link_settings
from basketwise.operators.recommend import recommend_cold_start, popular_fallback
from basketwise.operators.splits import split_overlap
from basketwise.periods import CUTOFFS, Cutoffs
from basketwise.plans.reporting import check_density, save_report
from basketwise.plans.serving import link_boosted_lists, selector_lists
from basketwise.plans.shop import Shop
from basketwise.settings import (
    AS_OF,
    NEGATIVES_PER_CUSTOMER,
    SUBMISSION_ITEMS,
    TOP_K,
    TRIED_LINK_COUNTS,
    TRIED_SUPPORTS,
    Boosting,
    ListSettings,
)
from basketwise.sources import submission, warm_lists
from basketwise.sources.tables import (
    Data,
    fingerprint_files,
    locate_table,
    read_table,
    require_table,
)
from basketwise.sources.versions import (
    label_for,
    new_version,
    publish,
    read_published,
    resumable_path,
)
from basketwise.sources.workspace import (
    materialize_bucketed,
    output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

_INPUTS = ("purchases", "item_catalog", "ground_truth")


def link_boosted_full_run(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    boosting: Boosting = Boosting(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Train the ranker, recommend with the co-purchase boost, and write the submission.

    Target customers without recommendations get the tiered cold-start fallback. Writes
    ``model``, ``final_lists``, ``submission`` and ``reports`` to the output directory.
    """
    output = output_folder(spark, output_dir)
    return _run_link_boosted_pipeline(
        _load_shop(spark, data_dir, output, cutoffs, lists), output, boosting
    )


def link_tuning_and_rollout(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    boosting: Boosting = Boosting(),
    k: int = TOP_K,
    negatives_per_customer: int = NEGATIVES_PER_CUSTOMER,
    min_supports: Sequence[int] = TRIED_SUPPORTS,
    link_counts: Sequence[int] = TRIED_LINK_COUNTS,
) -> DataFrame:
    """Tune the co-purchase settings by backtesting, then run the link-boosted pipeline with them.

    Links built from the label month are evaluated on the serving period. Selects the settings
    with the most hits, breaking ties by higher minimum support and then by fewer links per item.
    Also writes ``link_settings`` to the output directory.
    """
    output = output_folder(spark, output_dir)
    shop = _load_shop(
        spark, data_dir, output, cutoffs, ListSettings(k, negatives_per_customer)
    )
    with sized_for(shop.purchases):
        recent_df = shop.split_tallies.filter("split = 'recent'")
        train_df = recent_df.dropna(subset=["customer_id", "item_id"])
        backtest_df = backtest_link_settings(
            train_df, shop.history, min_supports, link_counts
        )
    sort_cols = F.desc("hits"), F.desc("min_support"), "links_per_item"
    best_trial_df = (
        save_report(backtest_df, output, "link_settings").orderBy(*sort_cols).limit(1)
    )
    best_trial = publish(best_trial_df, f"{output}/link_settings").first()
    best_params = {name: best_trial[name] for name in ("min_support", "links_per_item")}
    shop.lists = replace(shop.lists, **best_params)
    final_df = _run_link_boosted_pipeline(shop, output, boosting)
    final_df = final_df.withColumns(
        {name: F.lit(value) for name, value in best_params.items()}
    )
    return final_df.withColumn("tuning_hits", F.lit(best_trial.hits).cast("bigint"))


def selector_full_run(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    boosting: Boosting = Boosting(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Train the ranker, score candidates from five strategies, and write the submission.

    Writes ``model``, ``warm_lists``, ``final_lists``, ``submission`` and ``reports`` to the
    output directory. A rerun with the same input files and settings resumes from the saved
    warm lists or, if those are unavailable, from the saved model.
    """
    output = output_folder(spark, output_dir)
    shop = replace(_load_shop(spark, data_dir, output, cutoffs, lists), as_of=as_of)
    fingerprint = fingerprint_files(
        spark, *(require_table(spark, data_dir, name) for name in _INPUTS)
    )
    run_label = label_for(fingerprint, cutoffs, as_of, boosting, lists)
    with scratch_scope(spark), sized_for(shop.purchases):
        return _run_selector_pipeline(shop, output, boosting, run_label)


def build_link_boosted_final_lists(shop: Shop) -> DataFrame:
    """Return each target customer's link-boosted list, or the cold-start fallback if empty."""
    boosted_df = link_boosted_lists(shop, shop.lists.k, targets_only=True)
    source_col = (
        F.when(F.col("linked"), "warm_linked").otherwise("warm_pool").alias("source")
    )
    warm_df = boosted_df.select("customer_id", "rank", "item_id", source_col, "score")
    warm_df = materialize_bucketed(warm_df, "customer_id", in_place=True)
    cold_targets_df = shop.ground_truth.join(
        warm_df.filter(F.col("rank") == 1), "customer_id", "left_anti"
    )
    cold_df = recommend_cold_start(
        cold_targets_df, shop.history, shop.links, shop.best_sellers, SUBMISSION_ITEMS
    )
    return union_all([warm_df, cold_df])


def selector_warm(shop: Shop) -> DataFrame:
    """Return the selector's recommendations for active target customers."""
    lists_df = selector_lists(shop, shop.lists.k)
    return lists_df.select(
        "customer_id", "rank", "item_id", F.lit("warm").alias("source"), "score"
    )


def build_selector_final_lists(shop: Shop, warm_df: DataFrame) -> DataFrame:
    """Union the warm lists with best sellers for target customers with no purchase history."""
    cold_targets_df = shop.ground_truth.join(shop.history, "customer_id", "left_anti")
    return union_all(
        [
            warm_df,
            popular_fallback(cold_targets_df, shop.best_sellers, SUBMISSION_ITEMS),
        ]
    )


def segment_precision(
    shop: Shop, final_df: DataFrame, ranked_df: DataFrame
) -> DataFrame:
    """Compute ``ranked_df`` precision per segment; targets scored in ``final_df`` are warm."""
    warm_df = final_df.filter(F.col("score").isNotNull() & (F.col("rank") == 1))
    return evaluation.precision_by_segment(
        evaluation.with_segment(shop.targets, warm_df), ranked_df
    )


def _load_shop(
    spark: SparkSession,
    data_dir: Data,
    output: str,
    cutoffs: Cutoffs,
    lists: ListSettings,
) -> Shop:
    """Load and validate the inputs. ``user_accounts`` is unused, so only warn if it is missing."""
    locate_table(spark, data_dir, "user_accounts")
    tables = {name: read_table(spark, data_dir, name) for name in _INPUTS}
    model_dir = f"{output}/model"
    return Shop(
        spark,
        data_dir,
        cutoffs,
        model_dir=model_dir,
        tables=tables,
        lists=lists,
        one_scan=True,
    )


def _run_link_boosted_pipeline(
    shop: Shop, output: str, boosting: Boosting
) -> DataFrame:
    with scratch_scope(shop.spark), sized_for(shop.purchases):
        run_concurrently(
            shop.spark,
            lambda: _train(shop, output, boosting),
            lambda: _report_splits(shop, output),
            lambda: shop.prepare("links", "best_sellers", "target_history"),
        )
        return _publish_and_evaluate(shop, build_link_boosted_final_lists(shop), output)


def _run_selector_pipeline(
    shop: Shop, output: str, boosting: Boosting, run_label: str
) -> DataFrame:
    spark = shop.spark
    warm_path = resumable_path(spark, f"{output}/warm_lists", run_label)
    if warm_path is None:
        run_concurrently(
            spark,
            lambda: _train(shop, output, boosting, run_label),
            lambda: _report_splits(shop, output),
            lambda: shop.prepare("offers", "best_sellers", "history"),
        )
        with new_version(spark, f"{output}/warm_lists", run_label) as warm_path:
            selector_warm(shop).write.parquet(f"{warm_path}/scored")
            warm_lists.write_list_files(
                _read_scored_lists(spark, warm_path), f"{warm_path}/json"
            )
    else:
        log.info("resuming from the warm lists at %s", warm_path)

    lists_df = warm_lists.parse_lists(
        warm_lists.read_list_files(spark, f"{warm_path}/json")
    )
    precision_df = evaluation.list_precision(
        evaluation.join_recommendation_lists(shop.targets, lists_df)
    )
    final_df, _ = run_concurrently(
        spark,
        lambda: _publish_and_evaluate(
            shop,
            build_selector_final_lists(shop, _read_scored_lists(spark, warm_path)),
            output,
        ),
        lambda: save_report(precision_df, output, "warm_precision"),
    )
    return final_df


def _report_splits(shop: Shop, output: str) -> None:
    save_report(split_overlap(shop.split_tallies), output, "splits")


def _train(
    shop: Shop, output: str, boosting: Boosting, run_label: str | None = None
) -> None:
    """Train and save the model, or reuse one saved under ``run_label``. The model is published
    only after its density report is written; feature importance is written on every call.
    """
    saved_model_path = run_label and resumable_path(
        shop.spark, shop.model_dir, run_label
    )
    if saved_model_path:
        log.info("resuming from the model at %s", saved_model_path)
    else:
        example_counts_df = ranker.aggregate_examples(
            shop.examples.with_features(shop.lists.negatives_per_customer)
        )
        with new_version(shop.spark, shop.model_dir, run_label or "full") as path:
            run_concurrently(
                shop.spark,
                lambda: ranker.fit_ranker(example_counts_df, boosting).write.parquet(
                    path
                ),
                lambda: check_density(example_counts_df, output),
            )
    model_df = read_published(shop.spark, shop.model_dir)
    save_report(ranker.feature_importance(model_df), output, "feature_importance")


def _read_scored_lists(spark: SparkSession, saved: str) -> DataFrame:
    return spark.read.schema(ranker.LIST_SCHEMA).parquet(f"{saved}/scored")


def _publish_and_evaluate(shop: Shop, lists: DataFrame, output: str) -> DataFrame:
    """Publish the final lists and the submission, then evaluate the written files."""
    final_df = publish(lists, f"{output}/final_lists")
    submission_df = submission.publish_submission(
        submission.to_submission(final_df), f"{output}/submission"
    )
    precision_df = segment_precision(
        shop, final_df, submission.submission_rows(submission_df)
    )
    save_report(precision_df, output, "precision_by_segment")
    return final_df
