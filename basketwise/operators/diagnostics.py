"""Diagnostic reports that compare candidate sources, settings and recommenders.

``targets`` is always a DataFrame as returned by ``evaluation.enrich_targets``.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.lists import (
    coalesce_to_empty_array,
    collect_as_scalar_array,
    unpivot_columns,
)
from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import (
    build_report_rows,
    total,
    union_all,
    with_precision,
)
from basketwise.operators.copurchase import (
    expand_history_links,
    outgoing_links,
    pair_supports,
    strongest_links,
)
from basketwise.operators.evaluation import hit_count, with_item_list
from basketwise.operators.popularity import item_sales
from basketwise.operators.selector import STRATEGIES
from basketwise.operators.splits import split_name
from basketwise.periods import ALL_TIME, Cutoffs
from basketwise.settings import FEATURES, TOP_K
from basketwise.sources.workspace import materialize

_PAIR_KEYS = ["customer_id", "item_id"]


def _truth_pairs(targets: DataFrame, *columns: str) -> DataFrame:
    return targets.select("customer_id", F.explode("truth").alias("item_id"), *columns)


def compare_sources(
    targets: DataFrame,
    personalized: Mapping[str, DataFrame],
    shared: Mapping[str, DataFrame],
) -> DataFrame:
    """Report each source's candidates, hits, hits on new items, and hits unique to that source.

    ``personalized`` sources hold distinct customer-item pairs; ``shared`` sources are top-k tables
    used for every customer.
    """
    for source, pairs in personalized.items():
        targets = with_item_list(targets, pairs, source)
    sources = [*personalized, *shared]
    lists = targets.withColumns(
        {source: collect_as_scalar_array(top) for source, top in shared.items()}
    )
    with_hits = lists.withColumns(
        {f"{s}_hits": F.array_intersect(s, "truth") for s in sources}
    )

    def build_row(source: str) -> dict:
        hits_col = f"{source}_hits"
        other_hits = F.concat(
            F.array(), *[f"{other}_hits" for other in sources if other != source]
        )
        num_candidates = total(F.size(source))
        hits = total(F.size(hits_col))
        return {
            "source": source,
            "proposals": num_candidates,
            "hits": hits,
            "new_hits": total(hit_count(hits_col, "new_truth")),
            "sole_hits": total(F.size(F.array_except(hits_col, other_hits))),
            "hit_rate": F.try_divide(hits, num_candidates),
            "recall": F.try_divide(hits, total(F.size("truth"))),
        }

    return build_report_rows(with_hits, map(build_row, sources))


def recall_by_budget(
    targets: DataFrame, candidates: DataFrame, items: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Report the recall of the selector's candidates at each ``budget``."""
    ground_truth = (
        _truth_pairs(targets)
        .join(items, "item_id", "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("truth_pairs"), F.collect_list("place").alias("wanted"))
    )
    candidate_items = F.concat(*STRATEGIES)
    per_customer = candidates.join(ground_truth, "customer_id", "left").select(
        "budget",
        "truth_pairs",
        F.size(candidate_items).alias("candidates"),
        hit_count(candidate_items, coalesce_to_empty_array("wanted")).alias("hits"),
    )

    def build_row(budget: int) -> dict:
        matches_budget = F.col("budget") == budget
        hits = total("hits", matches_budget)
        truth_pairs = total("truth_pairs", matches_budget)
        return {
            "budget": budget,
            "candidates": total("candidates", matches_budget),
            "hits": hits,
            "customers_hit": F.count_if(matches_budget & (F.col("hits") > 0)),
            "truth_pairs": truth_pairs,
            "recall": F.try_divide(hits, truth_pairs),
        }

    return build_report_rows(per_customer, map(build_row, budgets))


def compare_cold_start_lists(
    targets: DataFrame, purchases: DataFrame, cutoffs: Cutoffs, k: int = TOP_K
) -> DataFrame:
    """Report the precision of each split's ``k`` best sellers for targets with no history."""
    sales = item_sales(purchases, ALL_TIME, by=[split_name(cutoffs).alias("split")])
    best_sellers = top_per_group(
        sales, ["split"], [F.desc("purchase_count"), "item_id"], k
    )
    list_aggs = [
        F.collect_list(F.when(F.col("split") == split, F.col("item_id"))).alias(split)
        for split in cutoffs.splits
    ]
    cold_targets = targets.filter(~F.col("has_history"))
    rows = [
        {
            "split": split,
            "customers": F.count("*"),
            "hits": total(hit_count(f"lists.{split}", "truth")),
        }
        for split in cutoffs.splits
    ]
    with_lists = cold_targets.withColumn(
        "lists", best_sellers.agg(F.struct(*list_aggs)).scalar()
    )
    return with_precision(build_report_rows(with_lists, rows), k)


def sweep_link_settings(
    targets: DataFrame,
    history: DataFrame,
    min_supports: Sequence[int],
    link_counts: Sequence[int],
) -> DataFrame:
    """Count links, unpurchased candidates and hits for every combination of the two settings.

    Links are ranked by support, so each stricter link table is a subset of the least restrictive
    one, with the same ranks. Only that table is built and joined to the history.
    """
    supports = pair_supports(history, min(min_supports))
    adjacency = outgoing_links(strongest_links(supports, max(link_counts)))
    links = adjacency.select(F.inline("links"))
    grid = list(product(min_supports, link_counts))
    best_ranks = {
        s: F.min(F.when(F.col("support") >= s, F.col("rank"))) for s in min_supports
    }
    candidates = (
        expand_history_links(
            history.join(targets, "customer_id", "left_semi"), adjacency
        )
        .groupBy("customer_id", "item_id")
        .agg(
            F.bool_and(F.isnotnull("rank")).alias("unbought"),
            *[
                rank.alias(f"rank_at_{min_support}")
                for min_support, rank in best_ranks.items()
            ],
        )
        .filter("unbought")
        .join(_truth_pairs(targets).withColumn("hit", F.lit(True)), _PAIR_KEYS, "left")
    )

    def build_row(min_support: int, link_count: int) -> dict:
        is_candidate = F.col(f"rank_at_{min_support}") <= link_count
        num_candidates = F.count_if(is_candidate)
        hits = F.count_if(is_candidate & F.col("hit"))
        return {
            "min_support": min_support,
            "links_per_item": link_count,
            "links": F.count_if(
                (F.col("support") >= min_support) & (F.col("rank") <= link_count)
            ),
            "proposals": num_candidates,
            "hits": hits,
            "hit_rate": F.try_divide(hits, num_candidates),
        }

    return build_report_rows(
        union_all([candidates, links]), [build_row(*params) for params in grid]
    )


def backtest_link_settings(
    train: DataFrame,
    holdout: DataFrame,
    min_supports: Sequence[int],
    link_counts: Sequence[int],
    k: int = TOP_K,
) -> DataFrame:
    """Report precision at ``k`` for every combination of the two settings. Unpurchased items are
    recommended from the ``train`` history and evaluated on ``holdout``, for customers in both.

    The least restrictive link table is joined once. A higher minimum support only truncates a
    list, so candidates are ranked once per link count.
    """
    supports = pair_supports(train, min(min_supports))
    adjacency = outgoing_links(strongest_links(supports, max(link_counts)))
    returning_history = train.join(holdout, "customer_id", "left_semi")
    max_supports = [
        F.max(F.when(F.col("rank") <= n, F.col("support"))) for n in link_counts
    ]
    customer_window = Window.partitionBy("customer_id")
    ranks = [
        F.row_number().over(
            customer_window.orderBy(F.col("strengths")[i].desc(), "item_id")
        )
        for i in range(len(link_counts))
    ]
    candidates = (
        expand_history_links(returning_history, adjacency)
        .groupBy(_PAIR_KEYS)
        .agg(
            F.bool_and(F.isnotnull("rank")).alias("unbought"),
            F.array(max_supports).alias("strengths"),
        )
        .filter("unbought")
        .withColumn("places", F.array(ranks))
        .filter(F.array_min("places") <= k)
    )
    customers = returning_history.groupBy("customer_id").agg(
        F.lit(True).alias("returned")
    )
    rows = [
        {
            "min_support": min_support,
            "links_per_item": link_count,
            "customers": F.count_if("returned"),
            "hits": F.count_if(
                (F.col("strengths")[i] >= min_support) & (F.col("places")[i] <= k)
            ),
        }
        for min_support, (i, link_count) in product(
            min_supports, enumerate(link_counts)
        )
    ]
    holdout_hits = candidates.join(holdout, _PAIR_KEYS, "left_semi")
    return with_precision(
        build_report_rows(union_all([holdout_hits, customers]), rows), k
    )


def classify_truth_outcomes(
    targets: DataFrame, ranked: DataFrame, history: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Assign an ``outcome`` to each ground-truth pair, given all ``ranked`` candidates and the
    ``history`` they came from. Pairs that were candidates also get a ``strategy`` and ``place``.
    """
    outcome = (
        F.when(F.col("rank") <= k, "hit")
        .when(F.col("rank") > k, "outranked")
        .when(~F.col("has_history"), "cold_customer")
        .when(F.isnull("sold"), "unsold_item")
        .otherwise("not_proposed")
    )
    # Materialize so that Spark can split the join partitions skewed by popular items.
    sold_items = materialize(
        history.select("item_id", F.lit(True).alias("sold")).distinct()
    )
    return (
        _truth_pairs(targets, "has_history")
        .join(sold_items, "item_id", "left")
        .join(ranked, _PAIR_KEYS, "left")
        .select(
            *_PAIR_KEYS,
            outcome.alias("outcome"),
            "strategy",
            F.col("rank").alias("place"),
        )
    )


def feature_drift(train: DataFrame, serving: DataFrame) -> DataFrame:
    """Report each feature's row count, mean and fraction of zeros in both datasets, and the exact
    Kolmogorov-Smirnov ``distance`` between them. Only value counts are sorted, never raw rows.
    """
    datasets = {"train": train, "serving": serving}
    value = F.col("value")
    unpivoted = unpivot_columns(
        "feature", "value", {name: F.col(name) for name in FEATURES}
    )
    counts = (
        union_all(
            df.select(unpivoted, F.lit(1).alias(dataset))
            for dataset, df in datasets.items()
        )
        .groupBy("feature", "value")
        .agg(*[F.count(dataset).alias(dataset) for dataset in datasets])
    )
    window = Window.partitionBy("feature")
    train_cdf, serving_cdf = (
        F.try_divide(
            F.sum(dataset).over(window.orderBy(value)), F.sum(dataset).over(window)
        )
        for dataset in datasets
    )

    def build_row(feature: str) -> dict:
        is_feature = F.col("feature") == feature
        sizes = {dataset: total(dataset, is_feature) for dataset in datasets}
        return {
            "feature": feature,
            **{f"{dataset}_rows": size for dataset, size in sizes.items()},
            **{
                f"{dataset}_mean": F.try_divide(
                    total(value * F.col(dataset), is_feature), size
                )
                for dataset, size in sizes.items()
            },
            **{
                f"{dataset}_zero_share": F.try_divide(
                    total(dataset, is_feature & (value == 0)), size
                )
                for dataset, size in sizes.items()
            },
            "distance": F.max(F.when(is_feature, F.col("gap"))),
        }

    return build_report_rows(
        counts.withColumn("gap", F.abs(train_cdf - serving_cdf)),
        map(build_row, FEATURES),
    )


def catalog_coverage(
    recommended: DataFrame, sales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report each category's coverage and its share of recommendation slots and of sales."""
    slots = recommended.groupBy("item_id").agg(F.count("*").alias("slots"))
    categories = materialize(
        catalog.join(slots, "item_id", "left")
        .join(sales, "item_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("catalog_items"),
            F.count("slots").alias("recommended_items"),
            total("slots").alias("slots"),
            total("purchase_count").alias("purchase_count"),
        )
    )
    shares = {
        share: F.try_divide(column, categories.agg(F.sum(column)).scalar())
        for share, column in (
            ("slot_share", "slots"),
            ("purchase_share", "purchase_count"),
        )
    }
    coverage = F.try_divide("recommended_items", "catalog_items")
    return categories.withColumns({"coverage": coverage, **shares})


def compare_recommenders(
    targets: DataFrame, recommenders: Mapping[str, DataFrame], k: int = TOP_K
) -> DataFrame:
    """Report each recommender's hits and ``wins`` (excluding ties), on new items and all items."""
    for name, ranked in recommenders.items():
        targets = with_item_list(targets, ranked.filter(F.col("rank") <= k), name)
    truth_cols = {True: "new_truth", False: "truth"}
    cases = list(product(recommenders, truth_cols))
    with_hits = targets.withColumns(
        {
            f"{name}_{only_new}": hit_count(name, truth_cols[only_new])
            for name, only_new in cases
        }
    )

    def build_row(name: str, only_new: bool) -> dict:
        hits = F.col(f"{name}_{only_new}")
        other_hit_cols = [
            f"{other}_{only_new}" for other in recommenders if other != name
        ]
        return {
            "recommender": name,
            "filter_bought": only_new,
            "customers": F.count("*"),
            "hits": total(hits),
            "wins": F.count_if(hits > F.array_max(F.array(F.lit(0), *other_hit_cols))),
        }

    return with_precision(
        build_report_rows(with_hits, [build_row(*case) for case in cases]), k
    )
