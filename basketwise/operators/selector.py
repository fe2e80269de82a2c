"""Candidate selector that merges five strategies into one candidate set per customer."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise import settings
from basketwise.functions.lists import (
    collect_by_rank,
    coalesce_to_empty_array,
    collect_as_scalar_array,
    unpivot_columns,
)
from basketwise.functions.parallel import (
    locked_cached_property,
    run_concurrently,
    spread,
)
from basketwise.functions.ranking import top_overall
from basketwise.operators import strategies
from basketwise.operators.business import interleave_rules, rule_lists
from basketwise.operators.catalog import (
    rank_items_by_popularity,
    explode_ranked_items,
    similar_item_positions,
    similar_item_rows,
)
from basketwise.operators.popularity import most_popular, popularity_table
from basketwise.operators.transitions import best_successors
from basketwise.settings import CandidateBudget
from basketwise.sources.workspace import materialize, materialize_bucketed

# The strategies that have a share of the budget, in order of precedence.
BUDGETED_STRATEGIES = ("collaborative", "content", "reorder", "business")
STRATEGIES = (*BUDGETED_STRATEGIES, "popular")
# Lookup tables sufficient to select candidates for a single customer.
LOOKUPS = (
    "history",
    "successors",
    "popularity",
    "top_popular",
    "similar",
    "business",
    "reorder",
)


class CandidateSelector(ABC):
    """Generates candidates for all customers in one batch.

    Tables shared between strategies are computed lazily and cached.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    @abstractmethod
    def items(self) -> DataFrame:
        """All recommendable items, with the position (``place``) that identifies each in arrays."""

    @property
    @abstractmethod
    def _history(self) -> DataFrame:
        """Each customer's purchase history for the selector's training period."""

    @property
    @abstractmethod
    def _related(self) -> DataFrame:
        """The output of ``strategies.related_item_positions``."""

    @property
    @abstractmethod
    def _rule_lists(self) -> DataFrame:
        """The output of ``business.rule_lists``."""

    def prepare(self) -> None:
        """Precompute the shared tables concurrently."""
        run_concurrently(self.spark, lambda: self._related, lambda: self._rule_lists)

    def history_of(self, customers: DataFrame | None) -> DataFrame:
        """Return the period's purchase history for ``customers``, or for everyone if None."""
        if customers is None:
            return self._history
        return self._history.join(customers, "customer_id", "left_semi")

    def collaborative(
        self,
        limit: int = settings.COLLABORATIVE_CANDIDATES,
        customers: DataFrame | None = None,
    ) -> DataFrame:
        """Return ranked items bought after, or similar to, each customer's latest items."""
        related = self._related
        candidates = strategies.generate_collaborative_candidates(
            self.history_of(customers), related, limit
        )
        return explode_ranked_items(candidates, self.items, "item_id")

    def content(
        self,
        limit: int = settings.CONTENT_CANDIDATES,
        customers: DataFrame | None = None,
    ) -> DataFrame:
        """Return ranked items that match each customer's preferences and price band."""
        candidates = strategies.generate_content_candidates(
            self.history_of(customers), self.items, limit
        )
        return explode_ranked_items(
            candidates, self.items, "item_id", "popularity_score"
        )

    def reorder(
        self,
        limit: int = settings.REORDER_CANDIDATES,
        customers: DataFrame | None = None,
    ) -> DataFrame:
        """Return ranked reorder candidates for each customer."""
        return strategies.reorder_items(self.history_of(customers), limit)

    def business(self, limit: int = settings.BUSINESS_CANDIDATES) -> DataFrame:
        """Return the ranked items that business rules promote to all customers."""
        return interleave_rules(self._rule_lists, limit)

    def popular(self) -> DataFrame:
        """Return the ranked popular items used to backfill candidate sets."""
        return most_popular(self.items.filter(F.col("popularity_score") > 0))

    def candidates(self, offers: DataFrame) -> DataFrame:
        """Explode ``offers`` to one row per budget, customer and item, with its ``strategy``."""
        strategy_cols = {name: F.col(name) for name in STRATEGIES}
        return (
            offers.select(
                "budget",
                "customer_id",
                unpivot_columns("strategy", "places", strategy_cols),
            )
            .withColumn("place", F.explode("places"))
            .join(self.items, "place")
            .select("budget", "customer_id", "item_id", "strategy")
        )

    def offers(self, customers: DataFrame, *budgets: CandidateBudget) -> DataFrame:
        """Return one row per customer and ``budget``, with an array of item positions per strategy.

        Items are deduplicated across strategies in order of precedence. Any budget left by the
        four budgeted strategies is backfilled with the top popular items. Backfill items that
        were already selected are dropped and not replaced.
        """
        limits = [
            F.struct(
                F.lit(budget.total).alias("budget"),
                *[
                    F.lit(getattr(budget, name)).alias(f"{name}_limit")
                    for name in BUDGETED_STRATEGIES
                ],
            )
            for budget in budgets
        ]
        max_budget = max(budgets, key=lambda budget: budget.total)
        candidates = self._strategy_lists(customers, max_budget).select(
            "*", F.inline(F.array(*limits))
        )

        selected = F.array().cast("array<bigint>")
        for name in BUDGETED_STRATEGIES:
            top_positions = F.slice(
                coalesce_to_empty_array(name), 1, F.col(f"{name}_limit")
            )
            candidates = candidates.withColumn(
                name, F.array_except(top_positions, selected)
            )
            selected = F.concat(selected, name)
        backfill = F.slice("popular", 1, F.col("budget") - F.size(selected))
        backfilled = candidates.withColumn(
            "popular", F.array_except(backfill, selected)
        )
        return backfilled.select("budget", "customer_id", *STRATEGIES)

    def _strategy_lists(
        self, customers: DataFrame, budget: CandidateBudget
    ) -> DataFrame:
        """Return one row per customer with each strategy's item positions in rank order."""
        self.prepare()
        customer_ids = customers.select("customer_id")
        scored_items = self.items.filter(F.col("popularity_score") > 0)
        business = self.business(budget.business).join(self.items, "item_id")
        business = business.orderBy("rank").limit(budget.business)
        popular = top_overall(scored_items, ["place"], settings.POPULAR_POOL_SIZE)
        full_history = self._history.select(
            "customer_id", "item_id", "purchase_count", "last_date"
        )
        targets = spread(customer_ids, "customer_id").join(
            full_history, "customer_id", "left"
        )
        targets = materialize_bucketed(targets, "customer_id")
        history = targets.filter(F.col("item_id").isNotNull())
        related = self._related
        reorder = strategies.reorder_items(
            spread(history, "customer_id"), budget.reorder
        )
        personalized = {
            "collaborative": strategies.generate_collaborative_candidates(
                history, related, budget.collaborative
            ),
            "content": strategies.generate_content_candidates(
                history, self.items, budget.content
            ),
            "reorder": reorder.join(self.items, "item_id")
            .groupBy("customer_id")
            .agg(collect_by_rank("place").alias("places")),
        }
        candidates = spread(targets.select("customer_id"), "customer_id").distinct()
        for name, df in personalized.items():
            candidates = candidates.join(
                df.withColumnRenamed("places", name), "customer_id", "left"
            )
        return candidates.withColumns(
            {
                "business": collect_as_scalar_array(business, "place"),
                "popular": collect_as_scalar_array(popular, "place"),
            }
        )


class LearningSelector(CandidateSelector):
    """Selector built from one period's customer-item purchase aggregates and item transitions."""

    def __init__(
        self,
        aggregates: DataFrame,
        transitions: DataFrame,
        catalog: DataFrame,
        as_of: datetime,
    ):
        super().__init__(catalog.sparkSession)
        self._unstored = aggregates
        self._catalog = catalog
        self._as_of = as_of
        self._successors = best_successors(transitions)

    @locked_cached_property
    def _tallies(self) -> DataFrame:
        return materialize_bucketed(self._unstored, "customer_id")

    @locked_cached_property
    def items(self) -> DataFrame:
        return rank_items_by_popularity(self._tallies, self._catalog)

    @locked_cached_property
    def _history(self) -> DataFrame:
        return self._tallies.filter(F.col("customer_id").isNotNull()).drop("discounted")

    @locked_cached_property
    def _related(self) -> DataFrame:
        successors, items = run_concurrently(
            self.spark, lambda: materialize(self._successors), lambda: self.items
        )
        related = strategies.related_item_positions(
            successors, similar_item_positions(items), items
        )
        return materialize(related, replacing=[successors])

    @locked_cached_property
    def _rule_lists(self) -> DataFrame:
        return materialize(rule_lists(self._tallies, self._catalog, self._as_of))

    def lookups(self) -> dict[str, DataFrame]:
        """Return the ``LOOKUPS`` tables by name, plus two more that ``StoredSelector`` needs."""
        run_concurrently(self.spark, lambda: self.items, lambda: self._rule_lists)
        return {
            "history": self._history,
            "successors": self._successors,
            "popularity": popularity_table(self._history, self._catalog),
            "top_popular": self.popular(),
            "similar": similar_item_rows(self.items),
            "business": self.business(),
            "reorder": strategies.repeat_items(self._history),
            "items": self.items,
            "rule_lists": self._rule_lists,
        }


class StoredSelector(CandidateSelector):
    """Selector that reads ``LearningSelector.lookups`` from ``path`` instead of raw purchases."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._path = path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._path}/{name}")

    @locked_cached_property
    def items(self) -> DataFrame:
        return self.table("items")

    @locked_cached_property
    def _history(self) -> DataFrame:
        return self.table("history")

    @locked_cached_property
    def _related(self) -> DataFrame:
        positions = self.items.selectExpr(
            "item_id AS similar_item_id", "array(place) AS places"
        )
        similar = (
            self.table("similar")
            .join(positions, "similar_item_id")
            .select("item_id", "places")
        )
        return materialize(
            strategies.related_item_positions(
                self.table("successors"), similar, self.items
            )
        )

    @locked_cached_property
    def _rule_lists(self) -> DataFrame:
        return self.table("rule_lists")
