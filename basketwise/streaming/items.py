"""Streaming jobs that maintain per-item tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import total, union_all
from basketwise.functions.times import week_start
from basketwise.operators.history import bought
from basketwise.operators.popularity import item_sales, with_popularity_score
from basketwise.periods import Period
from basketwise.settings import COLD_POOL_SIZE
from basketwise.sources.stored_tables import KeyedTable
from basketwise.streaming.base import PurchaseStream, make_upsert_handler


class PopularityStream(PurchaseStream):
    """Maintains each catalog item's purchase count, exact distinct buyers and popularity score.

    Stateful deduplication emits each item-buyer pair only once, so a best seller's buyers
    are distributed across the cluster and each micro-batch adds only new buyers.
    """

    _SCHEMA = "item_id string, purchase_count bigint, unique_buyers bigint, popularity_score double"

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, catalog: DataFrame
    ):
        super().__init__(spark, folder, period)
        self.catalog = catalog
        self.table = KeyedTable(
            spark, f"{folder}/popularity", self._SCHEMA, ["item_id"]
        )

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        item_buyers = bought(purchases, self.period).select("item_id", "customer_id")
        increments = union_all(
            [
                item_buyers.select("item_id", F.expr("1L").alias("purchase_count")),
                item_buyers.dropDuplicates().select(
                    "item_id", F.expr("1L").alias("unique_buyers")
                ),
            ]
        )
        return increments.writeStream.foreachBatch(
            make_upsert_handler(self.table, self._changed_items)
        )

    def _changed_items(self, increments: DataFrame) -> DataFrame:
        sum_exprs = [
            total(name).alias(name) for name in ("purchase_count", "unique_buyers")
        ]
        return with_popularity_score(
            union_all(
                [increments.withColumn("changed", F.lit(True)), self.table.read()]
            )
            .groupBy("item_id")
            .agg(F.max("changed").alias("changed"), *sum_exprs)
            .filter("changed")
            .join(self.catalog.select("item_id"), "item_id")
        )

    def result(self) -> DataFrame:
        return self.table.read()


class WeeklyBestSellerStream(PurchaseStream):
    """Maintains weekly best sellers. Late-arriving rows count toward the week of purchase."""

    _SCHEMA = "week_start date, rank int, item_id string, purchase_count bigint"

    def __init__(self, spark: SparkSession, folder: str, limit: int = COLD_POOL_SIZE):
        super().__init__(spark, folder)
        self.limit = limit
        self.table = KeyedTable(
            spark, f"{folder}/best_sellers", self._SCHEMA, ["week_start"]
        )

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        week = week_start("created_date").alias("week_start")
        sales = item_sales(purchases, self.period, by=[week])
        upsert_batch = make_upsert_handler(self.table, self._refreshed_lists)
        return sales.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def _refreshed_lists(self, updated_sales: DataFrame) -> DataFrame:
        """Rerank updated weeks. Counts never fall, so only ranked or updated items can qualify."""
        candidates = (
            union_all(
                [updated_sales.withColumn("changed", F.lit(True)), self.table.read()]
            )
            .groupBy("week_start", "item_id")
            .agg(
                F.max("purchase_count").alias("purchase_count"),
                F.max("changed").alias("changed"),
            )
        )
        order_by = [F.desc("purchase_count"), "item_id"]
        top_items = top_per_group(candidates, ["week_start"], order_by, self.limit)
        week_changed = F.max("changed").over(Window.partitionBy("week_start"))
        return top_items.withColumn("refreshed", week_changed).filter("refreshed")

    def result(self) -> DataFrame:
        return self.table.read()
