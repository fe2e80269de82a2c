"""Input tables and cached intermediate results shared by the steps of a run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import locked_cached_property, run_concurrently
from basketwise.operators.copurchase import (
    outgoing_links,
    pair_supports,
    strongest_links,
)
from basketwise.operators.evaluation import enrich_targets
from basketwise.operators.history import aggregate_purchases, merge_purchase_aggregates
from basketwise.operators.labels import Examples
from basketwise.operators.popularity import item_sales_from_counts, top_sellers
from basketwise.operators.ranker import Ranker
from basketwise.operators.selector import (
    LearningSelector,
    CandidateSelector,
    StoredSelector,
)
from basketwise.operators.splits import split_tallies
from basketwise.operators.transitions import count_transitions, purchase_events
from basketwise.periods import CUTOFFS, Cutoffs, Period
from basketwise.settings import AS_OF, CandidateBudget, ListSettings
from basketwise.sources.tables import Data, read_table
from basketwise.sources.versions import current_path, read_published
from basketwise.sources.workspace import materialize, materialize_bucketed

# Table name for the serving-period history stored alongside the selector's lookup tables.
SERVING_HISTORY = "serving_history"


@dataclass
class Shop:
    """Run context that computes each shared result once, on first access.

    ``tables`` overrides tables of the same name in ``data_dir``, and the model published at
    ``model_dir`` overrides its saved model. Lookups published at ``lookups_dir`` replace everything
    the selector would derive from purchases. Set ``one_scan`` when a run needs every period, so
    that all purchase histories come from a single aggregation.
    """

    spark: SparkSession
    data_dir: Data
    cutoffs: Cutoffs = CUTOFFS
    as_of: datetime = AS_OF
    budgets: Sequence[CandidateBudget] = (CandidateBudget(),)
    model_dir: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    lookups_dir: str | None = None
    lists: ListSettings = ListSettings()
    one_scan: bool = False

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.data_dir, name)

    def prepare(self, *property_names: str) -> "Shop":
        """Compute the named cached properties concurrently."""
        run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in property_names]
        )
        return self

    @locked_cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @locked_cached_property
    def catalog(self) -> DataFrame:
        return self.table("item_catalog")

    @locked_cached_property
    def ground_truth(self) -> DataFrame:
        return self.table("ground_truth")

    @locked_cached_property
    def split_tallies(self) -> DataFrame:
        return materialize_bucketed(
            split_tallies(self.purchases, self.cutoffs), "customer_id"
        )

    def _in_splits(self, *splits: str) -> DataFrame:
        return self.split_tallies.filter(
            F.col("split").isin(*splits) & F.isnotnull("item_id")
        )

    @locked_cached_property
    def _tallies(self) -> DataFrame:
        columns = ["customer_id", "item_id", "purchase_count", "last_date"]
        if self.one_scan:
            return self._in_splits("val").select(columns)
        return materialize(
            aggregate_purchases(self.purchases, self.cutoffs.val).select(columns)
        )

    @locked_cached_property
    def history(self) -> DataFrame:
        """Customer purchase history for the serving period."""
        if self.lookups_dir is not None:
            return self.selector.table(SERVING_HISTORY)
        return self._tallies.filter(F.col("customer_id").isNotNull())

    @locked_cached_property
    def links(self) -> DataFrame:
        """Co-purchase links for the serving period, one row per source item."""
        supports = pair_supports(self.history, self.lists.min_support)
        return outgoing_links(strongest_links(supports, self.lists.links_per_item))

    @locked_cached_property
    def best_sellers(self) -> DataFrame:
        return materialize(top_sellers(item_sales_from_counts(self._tallies)))

    @locked_cached_property
    def targets(self) -> DataFrame:
        """Target customers for recommendations, enriched for evaluation."""
        return enrich_targets(self.ground_truth, self.history)

    @locked_cached_property
    def target_history(self) -> DataFrame:
        """Purchase history filtered to target customers."""
        return materialize(
            self.history.join(self.ground_truth, "customer_id", "left_semi")
        )

    @locked_cached_property
    def active_targets(self) -> DataFrame:
        """IDs of target customers with at least one purchase in the serving period."""
        buyers = self.history.select("customer_id").distinct()
        return buyers.join(self.ground_truth.select("customer_id"), "customer_id")

    @locked_cached_property
    def ranker(self) -> Ranker:
        """The saved ranking model."""
        if self.model_dir is None:
            return Ranker(self.table("prior_ranker"))
        return Ranker(read_published(self.spark, self.model_dir))

    @locked_cached_property
    def selector(self) -> CandidateSelector:
        if self.lookups_dir is not None:
            return StoredSelector(
                self.spark, current_path(self.spark, self.lookups_dir)
            )
        if self.one_scan:
            aggregates = merge_purchase_aggregates(self._in_splits("recent", "val"))
        else:
            aggregates = aggregate_purchases(self.purchases, self.cutoffs.since_hist)
        return LearningSelector(
            aggregates, self._transitions(), self.catalog, self.as_of
        )

    def _transitions(self) -> DataFrame:
        events = purchase_events(self.purchases, self.cutoffs.since_hist, merged=False)
        return count_transitions(events)

    @locked_cached_property
    def offers(self) -> DataFrame:
        """The selector's candidate lists for active target customers under each budget."""
        targets, _ = run_concurrently(
            self.spark, lambda: self.active_targets, self.selector.prepare
        )
        return self.selector.offers(targets, *self.budgets)

    @locked_cached_property
    def examples(self) -> Examples:
        """Training examples, with labels from the month between the cutoffs."""
        if self.one_scan:
            in_label_period = F.col("split") == "recent"
            aggregates = self._in_splits("hist", "recent").withColumn(
                "labelled", in_label_period
            )
            return Examples(aggregates, self.catalog)
        return self._labelled_by(self.cutoffs.recent)

    @locked_cached_property
    def holdout(self) -> Examples:
        """Holdout examples, with labels from the period after the training label period."""
        return self._labelled_by(self.cutoffs.val)

    def _labelled_by(self, period: Period) -> Examples:
        in_period = period.contains().alias("labelled")
        aggregates = aggregate_purchases(
            self.purchases, Period(until=period.until), by=[in_period]
        )
        counts = aggregates.select(
            "labelled", "customer_id", "item_id", "purchase_count"
        )
        return Examples(materialize(counts), self.catalog)
