"""Business-rule candidates: items to promote regardless of customer preferences."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise import settings
from basketwise.functions.ranking import top_overall, top_per_group
from basketwise.functions.reports import union_all
from basketwise.operators.popularity import item_sales_from_counts, top_sellers
from basketwise.periods import Period

RULES = ("promoted", "new_arrival", "high_margin")


def rule_lists(
    purchase_counts: DataFrame, catalog: DataFrame, as_of: datetime = settings.AS_OF
) -> DataFrame:
    """Build a ranked list per ``rule_name``: items with the most ``discounted`` purchases, the
    latest new arrivals at ``as_of``, and items with the highest gross profit."""
    new_arrival_period = Period(after=as_of - timedelta(days=settings.NEW_ARRIVAL_DAYS))
    new_arrivals = catalog.filter(new_arrival_period.contains())
    promoted = purchase_counts.filter(F.col("discounted") > 0)
    promo_sales = item_sales_from_counts(
        promoted.withColumn("purchase_count", F.col("discounted"))
    )
    ranked_lists = (
        top_sellers(promo_sales, settings.PROMOTED_ITEMS),
        top_overall(new_arrivals, [F.desc("created_date")], settings.NEW_ARRIVALS),
        top_overall(catalog, [F.desc_nulls_last("gp")], settings.HIGH_MARGIN_ITEMS),
    )
    return union_all(
        items.select(F.lit(rule).alias("rule_name"), "rank", "item_id")
        for rule, items in zip(RULES, ranked_lists, strict=True)
    )


def interleave_rules(
    ranked_lists: DataFrame, limit: int = settings.BUSINESS_CANDIDATES
) -> DataFrame:
    """Interleave the rule lists round-robin, keeping the first occurrence of each item."""
    position = F.col("rank") * len(RULES) + F.array_position(
        F.lit(list(RULES)), F.col("rule_name")
    )
    deduplicated = top_per_group(
        ranked_lists.withColumn("turn", position), ["item_id"], ["turn"], 1
    )
    return top_overall(deduplicated, ["turn"], limit).select(
        "rank", "item_id", "rule_name"
    )
