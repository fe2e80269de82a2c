"""Streaming jobs that maintain per-customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketwise.operators.catalog import explode_attributes
from basketwise.operators.history import bought
from basketwise.periods import ALL_TIME, Period
from basketwise.settings import ATTRIBUTES, REPEAT_MIN_PURCHASES
from basketwise.sources.stored_tables import AppendTable, KeyedTable
from basketwise.sources.workspace import materialize
from basketwise.streaming.base import PurchaseStream, make_upsert_handler


def _aggregate_customer_items(purchases: DataFrame, period: Period) -> DataFrame:
    return (
        bought(purchases, period)
        .groupBy("customer_id", "item_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )


class HistoryStream(PurchaseStream):
    """Maintains purchase counts and dates per customer and item. The state store holds the running
    totals, and each micro-batch upserts the pairs that changed."""

    _SCHEMA = (
        "customer_id bigint, item_id string, purchase_count bigint, "
        "first_date timestamp_ntz, last_date timestamp_ntz, reorder boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, period: Period = ALL_TIME):
        super().__init__(spark, folder, period)
        keys = ["customer_id", "item_id"]
        self.table = KeyedTable(spark, f"{folder}/history", self._SCHEMA, keys)

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        is_reorder = F.col("purchase_count") >= REPEAT_MIN_PURCHASES
        totals = _aggregate_customer_items(purchases, self.period).withColumn(
            "reorder", is_reorder
        )
        return totals.writeStream.outputMode("update").foreachBatch(
            make_upsert_handler(self.table)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ProfileStream(PurchaseStream):
    """Maintains each customer's purchase count and latest date by brand, age group and category."""

    _KEYS = ("customer_id", "attribute", "attr_value")
    _SCHEMA = (
        "customer_id bigint, attribute string, attr_value string, "
        "purchase_count bigint, last_date timestamp_ntz"
    )

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, catalog: DataFrame
    ):
        super().__init__(spark, folder, period)
        self.catalog = catalog
        self.table = KeyedTable(spark, f"{folder}/profiles", self._SCHEMA, self._KEYS)

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        return purchases.writeStream.foreachBatch(
            make_upsert_handler(self.table, self._changed_profiles)
        )

    def _changed_profiles(self, batch_df: DataFrame) -> DataFrame:
        # Materialize so that Spark can split join partitions skewed by best-selling items.
        customer_items = materialize(_aggregate_customer_items(batch_df, self.period))
        delta = materialize(
            self._summed(
                customer_items.join(
                    self.catalog.select("item_id", *ATTRIBUTES), "item_id"
                )
                .select("*", explode_attributes(ATTRIBUTES))
                .filter(F.col("attr_value").isNotNull())
            )
        )
        return self._summed(
            delta.unionByName(self.table.read(matching=delta.select(*self._KEYS)))
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEYS).agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.max("last_date").alias("last_date"),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class SuggestionStream(PurchaseStream):
    """Suggests related items by joining incoming purchases to the static ``links`` table."""

    _SCHEMA = (
        "customer_id bigint, item_id string, triggers bigint, "
        "first_date timestamp_ntz, support bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, links: DataFrame
    ):
        super().__init__(spark, folder, period)
        self.links = links
        self.table = AppendTable(spark, f"{folder}/suggestions", self._SCHEMA)

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        return purchases.writeStream.foreachBatch(self._suggest)

    def _suggest(self, batch_df: DataFrame, batch_id: int) -> None:
        suggestions = (
            _aggregate_customer_items(batch_df, self.period)
            .withColumnsRenamed(
                {"item_id": "item_id_source", "purchase_count": "triggers"}
            )
            .join(
                self.links.withColumnRenamed("item_id_rec", "item_id"), "item_id_source"
            )
        )
        self.table.append(self._summed(suggestions), batch_id)

    def result(self) -> DataFrame:
        """Aggregate the suggestions from all batches into one row per customer and item."""
        return self._summed(self.table.read())

    @staticmethod
    def _summed(suggestions: DataFrame) -> DataFrame:
        return suggestions.groupBy("customer_id", "item_id").agg(
            F.sum("triggers").alias("triggers"),
            F.min("first_date").alias("first_date"),
            F.max("support").alias("support"),
        )
