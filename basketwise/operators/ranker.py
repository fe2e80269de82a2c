"""The boosted-tree model that predicts whether a customer will buy an item.

A model is a table with one row per tree, so it is saved and loaded like any other table and
externally trained models can be used without conversion.

Training only needs the label counts for each distinct combination of the three feature values.
Spark computes these exactly in one pass, and boosting runs on the aggregated table. That table has
at most ``Boosting.max_examples`` rows, and in practice far fewer.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions import boosting, scoring
from basketwise.functions.lists import unpivot_columns
from basketwise.functions.parallel import register_pickle_by_value
from basketwise.functions.ranking import top_overall, top_per_group
from basketwise.functions.reports import build_report_rows, total, union_all
from basketwise.operators.features import with_features
from basketwise.settings import ATTRIBUTES, FEATURES, Boosting
from basketwise.sources.schemas import COLUMNS, schema_of
from basketwise.sources.workspace import materialize

log = logging.getLogger(__name__)

register_pickle_by_value(boosting, scoring)

MODEL_SCHEMA = f"{schema_of('prior_ranker')}, split_gain array<double>"
LIST_SCHEMA = (
    "customer_id bigint, rank int, item_id string, source string, score double"
)
MAX_TREES = 20_000
MAX_BROADCAST_ITEMS = 500_000

_CUSTOMERS_PER_BATCH = 500


def aggregate_examples(examples: DataFrame) -> DataFrame:
    """Group examples by features and label and materialize the counts as ``weight``."""
    return materialize(
        examples.groupBy(*FEATURES, "label").agg(F.count("*").alias("weight"))
    )


def _label_counts(aggregated: DataFrame, max_examples: int) -> DataFrame:
    """Count ``ones`` and ``zeros`` per feature vector, downsampled uniformly to about
    ``max_examples`` examples."""
    weight = F.col("weight")
    num_examples = aggregated.agg(total("weight")).first()[0]
    if num_examples > max_examples:
        log.warning(
            "fitting on a sample of %d of the %d examples", max_examples, num_examples
        )
        rounding_noise = (
            F.shiftrightunsigned(F.xxhash64(*FEATURES, "label"), 11) / 2.0**53
        )
        weight = F.floor(weight * (max_examples / num_examples) + rounding_noise)
    return (
        aggregated.fillna(0.0, list(FEATURES))
        .where(weight > 0)
        .groupBy(*FEATURES)
        .agg(
            total(weight, F.col("label") == 1).alias("ones"),
            total(weight, F.col("label") == 0).alias("zeros"),
        )
    )


def fit_rankers(training: DataFrame, configs: Sequence[Boosting]) -> DataFrame:
    """Fit one model per hyperparameter config, each in its own task, numbered by ``model_no``.

    ``training`` may be pre-aggregated. All models train on the same examples, capped at the
    smallest ``max_examples`` in ``configs``.
    """
    aggregated = (
        training if "weight" in training.columns else aggregate_examples(training)
    )
    settings = [SimpleNamespace(**asdict(config)) for config in configs]
    features = list(FEATURES)

    def fit(key: tuple, label_counts: pd.DataFrame) -> pd.DataFrame:
        # A fixed row order and seed keep the model deterministic across task retries.
        sorted_pdf = label_counts.sort_values(features)
        counts = sorted_pdf["ones"].to_numpy(), sorted_pdf["zeros"].to_numpy()
        trees = boosting.fit_boosted_trees(
            sorted_pdf[features].to_numpy(), *counts, settings[key[0]]
        )
        return pd.DataFrame(trees).assign(model_no=key[0])

    return (
        _label_counts(aggregated, min(config.max_examples for config in configs))
        .withColumn("model_no", F.explode(F.lit(list(range(len(configs))))))
        .repartitionById(len(configs), "model_no")
        .groupBy("model_no")
        .applyInPandas(fit, f"model_no int, {MODEL_SCHEMA}")
    )


def fit_ranker(training: DataFrame, settings: Boosting = Boosting()) -> DataFrame:
    """Fit a single model. With no examples, it has no trees and always predicts 0.5."""
    return fit_rankers(training, [settings]).drop("model_no")


class Ranker:
    """A loaded model, sent to every task. Its size is validated and independent of data volume."""

    def __init__(self, model: DataFrame, max_shared_items: int = MAX_BROADCAST_ITEMS):
        trees = (
            model.select(*COLUMNS["prior_ranker"])
            .orderBy("tree_id")
            .limit(MAX_TREES + 1)
        )
        tree_table = trees.toArrow()
        if len(tree_table) > MAX_TREES:
            raise ValueError(f"a model may have {MAX_TREES} trees at most")
        self._forest = scoring.Forest(tree_table, len(FEATURES))
        self._max_shared_items = max_shared_items

    def probability(self) -> Column:
        """Return the purchase probability predicted from a row's feature columns."""
        forest = self._forest

        @F.arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            return pa.array(
                forest.probabilities([f.fill_null(0).to_numpy() for f in features])
            )

        return predict(*FEATURES)

    def best(
        self,
        candidates: DataFrame,
        bonuses: Mapping[str, float],
        items: DataFrame,
        k: int,
        key: str = "item_id",
        unbought_only: bool = False,
    ) -> DataFrame:
        """Return each customer's top ``k`` items: ``rank``, ``item_id``, ``source`` and ``score``.

        ``candidates`` has one row per customer, with their ``basket`` (see
        ``history.collect_basket_with_counts``) and one array per source in ``bonuses``. The arrays
        are disjoint and hold values of the ``key`` column of ``items``. The score is the predicted
        probability plus the source's bonus.

        If ``items`` is small enough to send to every task, the arrays are ranked within each
        partition, with no explode or shuffle. Otherwise they are exploded and joined.
        """
        items = items.select(*dict.fromkeys(["item_id", key, *ATTRIBUTES]))
        item_table = items.limit(self._max_shared_items + 1).toArrow()
        if len(item_table) > self._max_shared_items:
            return self._best_by_joins(
                candidates, bonuses, items, k, key, unbought_only
            )
        rank_args = (
            scoring.ItemCodes(item_table, key, ATTRIBUTES),
            self._forest,
            bonuses,
            k,
            unbought_only,
        )

        def rank_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _CUSTOMERS_PER_BATCH):
                    yield scoring.rank_candidate_batch(
                        batch.slice(start, _CUSTOMERS_PER_BATCH), *rank_args
                    )

        return candidates.select(
            "customer_id", "basket", F.array(*bonuses).alias("offers")
        ).mapInArrow(rank_candidates, LIST_SCHEMA)

    def _best_by_joins(
        self,
        candidates: DataFrame,
        bonuses: Mapping[str, float],
        items: DataFrame,
        k: int,
        key: str,
        unbought_only: bool,
    ) -> DataFrame:
        history = candidates.select("customer_id", F.inline("basket"))
        sources = {source: F.col(source) for source in bonuses}
        unpivoted = candidates.select(
            "customer_id", unpivot_columns("source", "keys", sources)
        )
        pairs = unpivoted.select("customer_id", "source", F.explode("keys").alias(key))
        if key != "item_id":
            pairs = pairs.join(items.select(key, "item_id"), key)
        if unbought_only:
            pairs = pairs.join(history, ["customer_id", "item_id"], "left_anti")
        bonus = F.coalesce(
            *[F.when(F.col("source") == s, value) for s, value in bonuses.items()]
        )
        score = self.probability() + bonus
        scored = with_features(pairs, history, items).withColumn("score", score)
        ranked = top_per_group(scored, ["customer_id"], [F.desc("score"), "item_id"], k)
        return ranked.select("customer_id", "rank", "item_id", "source", "score")


def log_loss(probability: Column) -> Column:
    """Return the per-example log loss, given the predicted probability that ``label`` is 1."""
    likelihood = F.when(F.col("label") == 1, probability).otherwise(1 - probability)
    return -F.log(F.greatest(likelihood, F.lit(1e-15)))


def compare_rankers(
    models: DataFrame, configs: Sequence[Boosting], datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per model from :func:`fit_rankers`, with its hyperparameters and, for each
    named dataset of aggregated examples, ``<name>_rows`` and the mean ``<name>_log_loss``.
    """
    examples = union_all(
        df.withColumn("set", F.lit(name)) for name, df in datasets.items()
    )
    losses = {
        f"loss_{model_no}": log_loss(
            Ranker(models.where(F.col("model_no") == model_no)).probability()
        )
        for model_no in range(len(configs))
    }
    sizes = {name: total("weight", F.col("set") == name) for name in datasets}

    def build_row(model_no: int, config: Boosting) -> dict:
        loss = F.col(f"loss_{model_no}") * F.col("weight")
        return {
            "model_no": model_no,
            "max_depth": config.max_depth,
            "rounds": config.trees,
            "learning_rate": config.learning_rate,
            **{f"{name}_rows": size for name, size in sizes.items()},
            **{
                f"{name}_log_loss": F.try_divide(
                    total(loss, F.col("set") == name), size
                )
                for name, size in sizes.items()
            },
        }

    return build_report_rows(
        examples.withColumns(losses),
        [build_row(*entry) for entry in enumerate(configs)],
    )


def feature_importance(model: DataFrame) -> DataFrame:
    """Return each feature's share of the total split gain and its rank by that share."""
    nodes = model.select(F.inline(F.arrays_zip("split_feature", "split_gain")))
    gains = {
        feature: total("split_gain", F.col("split_feature") == feature_index)
        for feature_index, feature in enumerate(FEATURES, start=1)
    }
    shares = build_report_rows(
        nodes,
        [
            {"feature": feature, "gain_share": F.try_divide(gain, sum(gains.values()))}
            for feature, gain in gains.items()
        ],
    ).fillna(0.0)
    return top_overall(shares, [F.desc("gain_share")], len(FEATURES), key="feature")
