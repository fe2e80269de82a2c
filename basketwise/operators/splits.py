"""Time-based splitting of purchases into history, label month and validation period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from basketwise.functions.reports import total
from basketwise.functions.times import parse_timestamp
from basketwise.operators.history import purchase_aggregates
from basketwise.periods import CUTOFFS, Cutoffs


def with_local_timestamp(df: DataFrame, column: str = "created_date") -> DataFrame:
    """Convert a string, date or timestamp column to timestamp_ntz. Invalid strings become null.

    Timezone-aware timestamps are converted to wall-clock time in the session time zone.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return df.withColumn(column, parse_timestamp(F.col(column)))
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    raise TypeError(
        f"{column} must be text, a date or a timestamp, not {dtype.simpleString()}"
    )


def split_name(cutoffs: Cutoffs = CUTOFFS, column: str = "created_date") -> Column:
    """Return the split name: 'hist', 'recent' or 'val', or 'undated' for a null timestamp."""
    cases = [
        F.when(period.contains(column), name) for name, period in cutoffs.splits.items()
    ]
    return F.coalesce(*cases, F.lit("undated"))


def split_by_time(
    df: DataFrame, cutoffs: Cutoffs = CUTOFFS, column: str = "created_date"
) -> DataFrame:
    """Drop rows without a valid timestamp and add a ``split`` column."""
    valid_rows = with_local_timestamp(df, column).filter(F.col(column).isNotNull())
    return valid_rows.withColumn("split", split_name(cutoffs, column))


def split_tallies(purchases: DataFrame, cutoffs: Cutoffs = CUTOFFS) -> DataFrame:
    """Aggregate purchases by ``split``, customer and item, including rows with null values."""
    grouped = purchases.groupBy(
        split_name(cutoffs).alias("split"), "customer_id", "item_id"
    )
    return grouped.agg(*purchase_aggregates())


def split_overlap(aggregates: DataFrame) -> DataFrame:
    """Return one row of split sizes and customer counts for history, the label month and both.

    ``aggregates`` must have ``split`` and ``purchase_count`` columns. Only customers in both
    periods give the ranker positive examples with non-zero features.
    """
    split_names = [*CUTOFFS.splits, "undated"]
    per_customer = aggregates.groupBy("customer_id").agg(
        *[
            total("purchase_count", F.col("split") == name).alias(name)
            for name in split_names
        ]
    )
    in_hist = F.col("customer_id").isNotNull() & (F.col("hist") > 0)
    in_recent = F.col("customer_id").isNotNull() & (F.col("recent") > 0)
    return per_customer.agg(
        *[total(name).alias(f"{name}_rows") for name in split_names],
        F.count_if(in_hist).alias("hist_customers"),
        F.count_if(in_recent).alias("recent_customers"),
        F.count_if(in_hist & in_recent).alias("shared_customers"),
    )
