"""Conversions between ranked rows and array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_by_rank(column: str = "item_id") -> Column:
    """Aggregate a group's values into an array ordered by ``rank``."""
    return F.sort_array(F.collect_list(F.struct("rank", column)))[column]


def collect_as_scalar_array(top_k_df: DataFrame, column: str = "item_id") -> Column:
    """Collect a top-k DataFrame into an array-valued scalar subquery, avoiding a join.

    The array is sent to every task, so only pass DataFrames bounded by a limit.
    """
    return top_k_df.coalesce(1).agg(collect_by_rank(column)).scalar()


def coalesce_to_empty_array(column: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(column, F.array())


def join_with_spaces(column: Column | str) -> Column:
    """Join the array's elements into a space-separated string."""
    return F.array_join(column, " ")


def unpivot_columns(
    key_column: str, value_column: str, columns: dict[str, Column]
) -> Column:
    """Unpivot ``columns`` into one ``(key_column, value_column)`` row per entry."""
    structs = [
        F.struct(F.lit(k).alias(key_column), v.alias(value_column))
        for k, v in columns.items()
    ]
    return F.inline(F.array(*structs))


def optimization_barrier(column: Column) -> Column:
    """Force the expression to be evaluated once, at this point in the query plan.

    Otherwise the optimizer would inline it into downstream filters, or collapse it into an
    aggregation that would then have to carry all of its input columns.
    """
    return F.explode(F.array(column))
