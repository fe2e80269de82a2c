"""Item-to-item purchase transitions. A customer's sequence is ordered by time, then item id."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import union_all
from basketwise.functions.times import month_start, time_bucket
from basketwise.operators.history import bought
from basketwise.periods import Period
from basketwise.settings import SUCCESSORS_PER_ITEM
from basketwise.sources.workspace import materialize_bucketed

SLICE_MINUTES = 10


def purchase_events(
    purchases: DataFrame, period: Period, merged: bool = True
) -> DataFrame:
    """Return one row per customer, timestamp and item, with its row count (``copies``) and time
    bucket (``slice``).

    With ``merged=False``, duplicates stay as separate rows. This avoids a shuffle and yields the
    same transitions, because duplicates are adjacent in the sequence.
    """
    events = bought(purchases, period).select("customer_id", "created_date", "item_id")
    if merged:
        events = events.groupBy(events.columns).agg(F.count("*").alias("copies"))
    else:
        events = events.withColumn("copies", F.lit(1))
    return events.withColumn("slice", time_bucket("created_date", SLICE_MINUTES))


def _transition_struct(target: str, count: Column) -> Column:
    return F.struct(
        F.col(target).alias("next_item_id"), count.cast("bigint").alias("transitions")
    )


def extract_transitions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``transitions`` from each event's ``item_id`` to a ``next_item_id``: one to the
    next event, and one self-transition per duplicate.

    To avoid sorting a customer's full history in one task, events are first linked within short
    time buckets. Then only each bucket's last event is linked to the first event of the
    customer's next bucket.
    """
    bucket_window = Window.partitionBy(*by, "customer_id", "slice").orderBy(
        "created_date", "item_id"
    )
    customer_window = Window.partitionBy(*by, "customer_id").orderBy("slice")
    with_next_item = events.withColumns(
        {
            "following": F.lead("item_id").over(bucket_window),
            "opening": F.first("item_id").over(bucket_window),
        }
    )
    interior_events = with_next_item.filter(F.col("following").isNotNull())
    boundary_events = with_next_item.filter(F.col("following").isNull()).withColumn(
        "following", F.lead("opening").over(customer_window)
    )
    transitions = F.array(
        _transition_struct("following", F.lit(1)),
        _transition_struct("item_id", F.col("copies") - 1),
    )
    return (
        interior_events.unionByName(boundary_events)
        .select(*by, "item_id", F.inline(transitions))
        .filter(F.col("next_item_id").isNotNull() & (F.col("transitions") > 0))
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the ``transitions`` from each ``item_id`` to each ``next_item_id``."""
    pairs = extract_transitions(events).groupBy("item_id", "next_item_id")
    return pairs.agg(F.sum("transitions").alias("transitions"))


def monthly_transitions(*events: DataFrame) -> DataFrame:
    """Materialize transition counts by item pair, source ``month`` and target ``next_month``.

    Events may be split across several DataFrames, as long as their customers are disjoint.
    """
    item_month = F.struct("item_id", month_start("created_date").alias("month"))
    transitions = union_all(
        extract_transitions(df.withColumn("item_id", item_month)) for df in events
    ).select(
        "item_id.*",
        F.col("next_item_id.item_id").alias("next_item_id"),
        F.col("next_item_id.month").alias("next_month"),
        "transitions",
    )
    grouped = transitions.groupBy("item_id", "month", "next_item_id", "next_month")
    return materialize_bucketed(
        grouped.agg(F.sum("transitions").alias("transitions")), "item_id"
    )


def transitions_within(
    monthly: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Roll up monthly transition counts from ``start_month`` to ``end_month``, inclusive."""
    in_range = monthly.filter(
        (F.col("month") >= start_month) & (F.col("next_month") <= end_month)
    )
    return in_range.groupBy("item_id", "next_item_id").agg(
        F.sum("transitions").alias("transitions")
    )


def best_successors(
    transitions: DataFrame, limit: int = SUCCESSORS_PER_ITEM
) -> DataFrame:
    """Return the items most often bought directly after each item."""
    ranked = top_per_group(
        transitions, ["item_id"], [F.desc("transitions"), "next_item_id"], limit
    )
    return ranked.select("item_id", "rank", "next_item_id", "transitions")
