"""Jobs that load, validate and split the raw inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import run_concurrently
from basketwise.functions.reports import union_all
from basketwise.functions.times import month_start
from basketwise.operators.quality import validate_inputs
from basketwise.operators.splits import (
    split_by_time,
    split_name,
    split_overlap,
    with_local_timestamp,
)
from basketwise.operators.stores import DeliveryStore
from basketwise.periods import CUTOFFS, MONTH_COLUMN, Cutoffs
from basketwise.sources.chunks import write_chunks
from basketwise.sources.schemas import COLUMNS
from basketwise.sources.tables import Data, read_table
from basketwise.sources.versions import new_version, publish
from basketwise.sources.workspace import materialize, output_folder

_CHUNKED = ("purchases", "item_catalog", "user_accounts")


def load_chunked_tables(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Export catalog, accounts and purchases as chunks to one directory and reload them by prefix.

    Returns each loaded table's row count, distinct ID count and date range for reconciliation
    with the source.
    """

    def export_and_load(chunk_dir: str, table: str) -> DataFrame:
        write_chunks(read_table(spark, data_dir, table), chunk_dir, table)
        loaded = read_table(spark, chunk_dir, table)
        return loaded.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(loaded.columns[0]).alias("id_count"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )

    with new_version(spark, f"{output_folder(spark, output_dir)}/chunks") as chunk_dir:
        tasks = [partial(export_and_load, chunk_dir, table) for table in _CHUNKED]
        return union_all(run_concurrently(spark, *tasks))


def input_validation_report(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count nulls, unknown IDs, late-arriving rows and duplicates that affect downstream jobs.

    Fails fast if a table is missing a declared column or has a column type mismatch.
    """
    return validate_inputs(*[read_table(spark, data_dir, table) for table in _CHUNKED])


def purchase_time_split(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
) -> DataFrame:
    """Write timestamped purchases partitioned by split, so each split can be read separately."""
    purchases = read_table(spark, data_dir, "purchases").drop(
        "chunk_date", MONTH_COLUMN
    )
    path = f"{output_folder(spark, output_dir)}/splits"
    return publish(split_by_time(purchases, cutoffs), path, partition_by=["split"])


def purchase_month_layout(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Write all purchases partitioned by purchase month and return the row count per month.

    Spark cannot skip Parquet row groups using ``TIMESTAMP_NTZ`` filters. When used as a data
    directory's ``purchases.parquet``, this copy lets every job prune partitions outside its period.
    """
    published = _publish_by_month(read_table(spark, data_dir, "purchases"), output_dir)
    return published.groupBy(MONTH_COLUMN).agg(F.count("*").alias("row_count"))


def purchase_consolidation(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Write the main exporter's purchases and the feed's latest deliveries as one typed table.

    Rows with unparseable timestamps are kept with a null timestamp. The layout matches
    ``purchase_month_layout``, so other jobs can use the output as their data directory.
    """
    feed = read_table(spark, data_dir, "purchase_feed")
    columns = list(COLUMNS["purchases"])
    latest = materialize(
        feed.groupBy("chunk_date").agg(F.max("delivery_no").alias("delivery_no"))
    )
    exporters = {
        "main": read_table(spark, data_dir, "purchases"),
        "feed": with_local_timestamp(feed.join(latest, latest.columns, "left_semi")),
    }
    combined = union_all(
        df.select(*columns, F.lit(name).alias("exporter"))
        for name, df in exporters.items()
    )
    return _publish_by_month(combined, output_dir).drop(MONTH_COLUMN)


def _publish_by_month(purchases: DataFrame, output_dir: str | None) -> DataFrame:
    path = f"{output_folder(purchases.sparkSession, output_dir)}/purchases.parquet"
    with_month = purchases.withColumn(MONTH_COLUMN, month_start("created_date"))
    # Rebalance to compact late-arriving rows into their month's files and split large partitions.
    return publish(
        with_month.hint("rebalance", MONTH_COLUMN), path, partition_by=[MONTH_COLUMN]
    )


def text_date_split(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Split the feed by time, parsing string timestamps and dropping rows that fail to parse."""
    feed = read_table(spark, data_dir, "purchase_feed")
    return split_by_time(feed.select("customer_id", "item_id", "created_date"), cutoffs)


def daily_chunk_merge(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Store the feed's initial deliveries, then overwrite any chunks that were redelivered."""
    feed = read_table(spark, data_dir, "purchase_feed")
    store = DeliveryStore(spark, f"{output_folder(spark, output_dir)}/purchase_feed")
    store.merge(feed.filter(F.col("delivery_no") == 1))
    store.merge(feed.filter(F.col("delivery_no") != 1))
    return store.read()


def split_overlap_report(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Report row counts per split and customer overlap between history and the label month."""
    split_columns = {"split": split_name(cutoffs), "purchase_count": F.lit(1)}
    return split_overlap(
        read_table(spark, data_dir, "purchases").withColumns(split_columns)
    )
