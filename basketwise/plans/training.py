"""Jobs that build training examples and fit, inspect and tune the ranker."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import run_concurrently
from basketwise.functions.ranking import top_overall
from basketwise.operators import ranker
from basketwise.operators.history import customer_items
from basketwise.operators.labels import positive_examples
from basketwise.periods import CUTOFFS, Cutoffs
from basketwise.plans.reporting import check_density, log_rows
from basketwise.plans.shop import Shop
from basketwise.settings import NEGATIVES_PER_CUSTOMER, Boosting
from basketwise.sources.tables import Data, read_table
from basketwise.sources.versions import publish
from basketwise.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

SEARCH_GRID = tuple(
    Boosting(max_depth=depth, trees=trees, learning_rate=rate)
    for depth in (8, 10)
    for trees, rate in ((500, 0.05), (800, 0.03))
)


def positive_labels(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Assign label 1 to every customer-item pair with a purchase between the two cutoffs."""
    return positive_examples(
        customer_items(read_table(spark, data_dir, "purchases"), cutoffs.recent)
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: Data,
    cutoffs: Cutoffs = CUTOFFS,
    negatives_per_customer: int = NEGATIVES_PER_CUSTOMER,
) -> DataFrame:
    """Assign label 0 to unpurchased best sellers in each customer's top categories."""
    return Shop(spark, data_dir, cutoffs).examples.negatives(negatives_per_customer)


def training_set(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    negatives_per_customer: int = NEGATIVES_PER_CUSTOMER,
) -> DataFrame:
    """Publish the labelled examples. Features exclude the label month to prevent leakage."""
    examples_df = Shop(spark, data_dir, cutoffs).examples.with_features(
        negatives_per_customer
    )
    published_df = publish(
        examples_df, f"{output_folder(spark, output_dir)}/training_set"
    )
    log.info("the training set holds %d examples", published_df.count())
    return published_df


def feature_density_report(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
) -> DataFrame:
    """Count the training examples with zero features, and warn if there are too many."""
    train_df = Shop(spark, data_dir, cutoffs).examples.with_features()
    return check_density(train_df, output_folder(spark, output_dir))


def _train_and_save_ranker(
    train_df: DataFrame, output_dir: str | None, boosting: Boosting
) -> DataFrame:
    """Fit a ranker, publish it as the latest version of ``model``, and read it back."""
    output_path = output_folder(train_df.sparkSession, output_dir)
    return publish(ranker.fit_ranker(train_df, boosting), f"{output_path}/model")


def ranker_training(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the ranker, then score the training set with the reloaded model."""
    train_df = materialize(Shop(spark, data_dir, cutoffs).examples.with_features())
    model_df = _train_and_save_ranker(train_df, output_dir, boosting)
    return train_df.withColumn("probability", ranker.Ranker(model_df).probability())


def ranker_feature_importance(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the ranker, then rank the features by split gain."""
    train_df = Shop(spark, data_dir, cutoffs).examples.with_features()
    return ranker.feature_importance(
        _train_and_save_ranker(train_df, output_dir, boosting)
    )


def ranker_holdout_validation(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train the ranker, score the next period's holdout set and report its log loss."""
    shop = Shop(spark, data_dir, cutoffs)
    model_df, holdout_df = run_concurrently(
        spark,
        lambda: _train_and_save_ranker(
            shop.examples.with_features(), output_dir, boosting
        ),
        lambda: shop.holdout.with_features(),
    )
    scored_df = materialize(
        holdout_df.withColumn("probability", ranker.Ranker(model_df).probability())
    )
    log_rows(
        "holdout",
        scored_df.agg(F.avg(ranker.log_loss(F.col("probability"))).alias("log_loss")),
    )
    return scored_df


def ranker_parameter_search(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    grid: Sequence[Boosting] = SEARCH_GRID,
) -> DataFrame:
    """Run a grid search and save the model with the lowest log loss on the holdout period."""
    shop = Shop(spark, data_dir, cutoffs)
    train_df, holdout_df = run_concurrently(
        spark,
        lambda: ranker.aggregate_examples(shop.examples.with_features()),
        lambda: ranker.aggregate_examples(shop.holdout.with_features()),
    )
    models_df = materialize(ranker.fit_rankers(train_df, grid))
    losses_df = ranker.compare_rankers(
        models_df, grid, {"train": train_df, "holdout": holdout_df}
    )
    sort_columns = ["holdout_log_loss", "max_depth", "rounds"]
    ranked_df = materialize(
        top_overall(losses_df, sort_columns, len(grid), key="model_no")
    )
    best_model_df = models_df.join(
        ranked_df.filter(F.col("rank") == 1), "model_no", "left_semi"
    )
    publish(best_model_df.drop("model_no"), f"{output_folder(spark, output_dir)}/model")
    return ranked_df.withColumn("chosen", F.col("rank") == 1).drop("model_no", "rank")
