"""Route incoming purchases to time-based splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketwise.operators.splits import split_name
from basketwise.periods import CUTOFFS, Cutoffs
from basketwise.sources.folders import Folder
from basketwise.sources.schemas import empty_table, schema_of
from basketwise.streaming.base import PurchaseStream


class SplitStream(PurchaseStream):
    """Appends each row, unchanged, to ``splits/split=<name>``; 'undated' is the quarantine split.

    Spark's file sink logs the files of each committed batch, so restarts create no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoffs: Cutoffs = CUTOFFS):
        super().__init__(spark, folder)
        self.cutoffs = cutoffs

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        routed_df = purchases.withColumn("split", split_name(self.cutoffs))
        sink = routed_df.writeStream.format("parquet").partitionBy("split")
        return sink.option("path", f"{self.folder}/splits")

    def rows(self) -> DataFrame:
        """Return the stored purchases with their ``split`` column."""
        schema = f"{schema_of('purchases')}, split string"
        if not Folder(self.spark, self.folder).has("splits"):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/splits")

    def result(self) -> DataFrame:
        """Return the row count and purchase time range per split and chunk date."""
        return (
            self.rows()
            .groupBy("split", "chunk_date")
            .agg(
                F.count("*").alias("row_count"),
                F.min("created_date").alias("first_date"),
                F.max("created_date").alias("last_date"),
            )
        )
