"""Expressions for reports that have a fixed set of rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_report_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Build one report row per entry of ``rows`` in a single pass over ``df``.

    Each entry maps column names to aggregates or constants. Unlike ``groupBy``, this emits a row
    even when no input data matches it.
    """
    structs = [
        F.struct(*[F.lit(expr).alias(name) for name, expr in row.items()])
        for row in rows
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def with_precision(report_df: DataFrame, k: int) -> DataFrame:
    """Add mean precision@k from ``hits`` and ``customers``, or null if there are no customers."""
    return report_df.withColumn(
        f"p_at_{k}", F.try_divide("hits", F.col("customers") * k)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
