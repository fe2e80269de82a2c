"""Top-k selection. Callers end each sort order with a unique column for deterministic ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None,
) -> DataFrame:
    """Add ``rank`` within each group and keep the top ``limit`` rows (all rows if None).

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most
    ``limit`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn("rank", F.row_number().over(window))
    return ranked_df if limit is None else ranked_df.filter(F.col("rank") <= limit)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, key: str = "item_id"
) -> DataFrame:
    """Return the top ``limit`` rows with a ``rank`` column, breaking ties by ``key``."""
    order_by = [*order_by, key]
    # A constant partition key avoids Spark's unpartitioned window warning. A single partition is
    # safe here because few rows remain after the limit.
    window = Window.partitionBy(F.hash(key).bitwiseAND(0)).orderBy(*order_by)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(window))
    )
