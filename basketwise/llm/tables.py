"""Input tables for the text operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.sources.tables import Data, DataFolder

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: Data, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. Also set the session's Arrow batch size limit if
    unset, because each batch is copied off-heap several times when transferred to Python.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    return spark.read.parquet(f"{DataFolder.of(data_dir).path}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (null as empty), avoiding name collisions and extra I/O."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
