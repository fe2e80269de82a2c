"""Read and write submissions: CSV records of a customer ID and space-separated item IDs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.lists import (
    optimization_barrier,
    collect_by_rank,
    join_with_spaces,
)
from basketwise.functions.ranking import top_per_group
from basketwise.sources.versions import new_version
from basketwise.sources.workspace import materialize

log = logging.getLogger(__name__)

HEADER = "customer_id,prediction"

# Two optionally quoted fields, with inner quotes escaped by doubling; the first is the customer ID.
_RECORD_PATTERN = r'\A("?)[0-9]{1,18}\1,(?:[^",]*+|"(?:[^"]++|"")*+")\z'
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_submission(ranked_df: DataFrame) -> DataFrame:
    """Aggregate ranked rows into one record per customer, with both fields as strings."""
    records_df = ranked_df.groupBy("customer_id").agg(
        join_with_spaces(collect_by_rank()).alias("prediction")
    )
    return records_df.withColumn("customer_id", F.col("customer_id").cast("string"))


def submission_rows(records_df: DataFrame) -> DataFrame:
    """Explode predictions into one row per item. Consecutive spaces leave gaps in the ranks."""
    exploded_df = records_df.select(
        F.col("customer_id").cast("bigint"),
        F.posexplode(F.split("prediction", " ")).alias("position", "item_id"),
    )
    return exploded_df.filter(F.col("item_id") != "").select(
        "customer_id", (F.col("position") + 1).alias("rank"), "item_id"
    )


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed submission files, keeping IDs as strings."""
    reader = spark.read.schema("customer_id string, prediction string").options(
        **_CSV_OPTIONS
    )
    return reader.csv(path, multiLine=True).fillna("", "prediction")


def publish_submission(records_df: DataFrame, output: str) -> DataFrame:
    """Publish a new CSV version at ``output``, log its row count and return the written records."""
    spark = records_df.sparkSession
    with new_version(spark, output) as path:
        records_df.write.options(**_CSV_OPTIONS).csv(path)
    published_df = read_submission(spark, path)
    log.info("submission at %s holds %d customers", path, published_df.count())
    return published_df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw submission lines as ``csv_text``, with a ``line_no`` that increases monotonically
    across files in name order but may have gaps."""
    sort_columns = ["_metadata.file_path", "_metadata.file_block_start", "in_block"]
    lines_df = spark.read.text(path).withColumn(
        "in_block", F.monotonically_increasing_id()
    )
    line_no = (F.monotonically_increasing_id() + 1).alias("line_no")
    return materialize(
        lines_df.orderBy(sort_columns).select(line_no, F.col("value").alias("csv_text"))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``customer_id`` and ``prediction`` parsed from raw lines; both are null if malformed."""
    csv_text = F.col("csv_text")
    id_text = F.replace(F.substring_index(csv_text, ",", 1), F.lit('"'))
    customer_id = F.when(csv_text.rlike(_RECORD_PATTERN), id_text.try_cast("bigint"))
    raw_prediction = F.substr(csv_text, F.instr(csv_text, ",") + 1)
    unquoted = F.replace(
        F.substr(raw_prediction, F.lit(2), F.length(raw_prediction) - 2),
        F.lit('""'),
        F.lit('"'),
    )
    prediction = F.when(raw_prediction.startswith('"'), unquoted).otherwise(
        raw_prediction
    )
    return lines_df.withColumn(
        "customer_id", optimization_barrier(customer_id)
    ).withColumn("prediction", F.when(F.col("customer_id").isNotNull(), prediction))


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that are neither a valid record nor the header."""
    is_rejected = F.col("customer_id").isNull() & ~F.col("csv_text").eqNullSafe(HEADER)
    return parsed_df.filter(is_rejected).select("line_no", "csv_text")


def report_rejected(parsed_df: DataFrame) -> None:
    """Log the number of rejected lines and the line number of the first one."""
    count, first_line_no = (
        rejected_lines(parsed_df).agg(F.count("*"), F.min("line_no")).first()
    )
    if count:
        log.warning(
            "skipping %d rejected submission lines, the first at line %d",
            count,
            first_line_no,
        )


def get_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid record with the highest line number for each customer."""
    valid_df = parsed_df.filter(F.col("customer_id").isNotNull())
    latest_df = top_per_group(valid_df, ["customer_id"], [F.desc("line_no")], 1)
    return latest_df.select("customer_id", "prediction")
