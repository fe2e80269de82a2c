"""Offline evaluation against the target customers' subsequent purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.lists import coalesce_to_empty_array
from basketwise.functions.reports import build_report_rows, total, with_precision
from basketwise.operators.history import build_baskets
from basketwise.settings import TOP_K

SEGMENTS = ("warm", "semi_cold", "pure_cold")


def collect_ground_truth(ground_truth: DataFrame) -> DataFrame:
    """Return one row per target with ``truth``, the distinct items they later purchased."""
    truth = F.array_compact(F.array_distinct(coalesce_to_empty_array("item_ids")))
    return ground_truth.select("customer_id", truth.alias("truth"))


def enrich_targets(ground_truth: DataFrame, history: DataFrame) -> DataFrame:
    """Return targets with their ``truth`` items, the subset not in their purchase history
    (``new_truth``), and a ``has_history`` flag."""
    return (
        collect_ground_truth(ground_truth)
        .join(build_baskets(history), "customer_id", "left")
        .select(
            "customer_id",
            "truth",
            F.array_except("truth", coalesce_to_empty_array("bought")).alias(
                "new_truth"
            ),
            F.col("bought").isNotNull().alias("has_history"),
        )
    )


def with_segment(targets: DataFrame, warm: DataFrame) -> DataFrame:
    """Add ``has_list``, true for the customers found in ``warm``, and the ``segment``."""
    warm_customers = warm.select(
        "customer_id", F.lit(True).alias("has_list")
    ).distinct()
    segment = (
        F.when(F.col("has_list"), "warm")
        .when(F.col("has_history"), "semi_cold")
        .otherwise("pure_cold")
    )
    flagged = targets.join(warm_customers, "customer_id", "left").fillna(
        False, "has_list"
    )
    return flagged.withColumn("segment", segment)


def with_item_list(
    targets: DataFrame, pairs: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add an unordered array column ``name`` of each target's items in ``pairs``; empty if none."""
    lists = pairs.groupBy(*by, "customer_id").agg(F.collect_list("item_id").alias(name))
    return targets.join(lists, [*by, "customer_id"], "left").withColumn(
        name, coalesce_to_empty_array(name)
    )


def hit_count(predicted: Column | str, relevant: Column | str) -> Column:
    """Count the distinct predicted items that are relevant."""
    return F.size(F.array_intersect(predicted, relevant)).cast("bigint")


def score_targets(targets: DataFrame, ranked: DataFrame, k: int = TOP_K) -> DataFrame:
    """Add each target's ``relevant``, ``predicted`` and ``hits`` counts for ranks up to ``k``.

    Only new items count as relevant. A target who purchased nothing new is flagged as
    ``repurchase_only`` and evaluated against their full ground truth instead.
    """
    repurchase_only = F.size("new_truth") == 0
    relevant = F.when(repurchase_only, F.col("truth")).otherwise(F.col("new_truth"))
    return with_item_list(targets, ranked.filter(F.col("rank") <= k), "top").select(
        *targets.columns,
        repurchase_only.alias("repurchase_only"),
        F.size(relevant).cast("bigint").alias("relevant"),
        F.size(F.array_distinct("top")).cast("bigint").alias("predicted"),
        hit_count("top", relevant).alias("hits"),
    )


def precision_by_segment(
    segmented: DataFrame, ranked: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Report precision at ``k`` per segment and overall ('all'), both excluding ('new_only') and
    including ('with_repurchase') targets who purchased nothing new."""
    modes = {"new_only": ~F.col("repurchase_only"), "with_repurchase": F.lit(True)}
    segments = {name: F.col("segment") == name for name in SEGMENTS} | {
        "all": F.lit(True)
    }
    rows = [
        {
            "eval_mode": mode,
            "segment": segment,
            "customers": F.count_if(mode_filter & segment_filter),
            "hits": total("hits", mode_filter & segment_filter),
            "repurchase_only": F.count_if(
                mode_filter & segment_filter & F.col("repurchase_only")
            ),
        }
        for mode, mode_filter in modes.items()
        for segment, segment_filter in segments.items()
    ]
    return with_precision(
        build_report_rows(score_targets(segmented, ranked, k), rows), k
    )


def join_recommendation_lists(
    targets: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Add each target's recommended ``items``. ``evaluated`` is true only for targets with both
    a purchase history and a list, even an empty one."""
    joined = targets.join(recommendations, "customer_id", "left")
    return joined.withColumn(
        "evaluated", F.col("has_history") & F.col("items").isNotNull()
    )


def list_precision(targets: DataFrame, k: int = TOP_K) -> DataFrame:
    """Report precision at ``k`` of warm customers' lists, against new items (``filter_bought``)
    and all items. Duplicate items count as separate hits; a target with no relevant items is
    reported as ``skipped`` but still included in the mean."""
    is_evaluated = F.col("evaluated")

    def build_row(filter_bought: bool, truth_col: str) -> dict:
        hits = F.filter(
            F.slice("items", 1, k), lambda item: F.array_contains(truth_col, item)
        )
        return {
            "filter_bought": filter_bought,
            "customers": F.count_if(is_evaluated),
            "cold_customers": F.count_if(~is_evaluated),
            "skipped": F.count_if(is_evaluated & (F.size(truth_col) == 0)),
            "hits": total(F.size(hits), is_evaluated),
        }

    return with_precision(
        build_report_rows(
            targets, [build_row(True, "new_truth"), build_row(False, "truth")]
        ),
        k,
    )
