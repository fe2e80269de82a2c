"""JSON recommendation list files, each an object mapping customer IDs to items in rank order."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.lists import collect_by_rank
from basketwise.functions.ranking import top_per_group

log = logging.getLogger(__name__)

CUSTOMERS_PER_FILE = 5000

# Validate files with a regex because Spark's JSON parser would coerce floats, booleans and nested
# values to item IDs and ignore trailing text. Possessive quantifiers keep matching linear
# in time and constant in stack depth.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_ENTRY = rf"(?:{_STRING}|-?[0-9]++|null){_WHITESPACE}"
_LIST = rf"\[{_WHITESPACE}(?:{_ENTRY}(?:,{_WHITESPACE}{_ENTRY})*+)?+\]"
_MEMBER = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}{_LIST}{_WHITESPACE}"
_FILE = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_MEMBER}(?:,{_WHITESPACE}{_MEMBER})*+)?+\}}{_WHITESPACE}\z"
_CUSTOMER_KEY = r"\A[0-9]{1,18}\z"


def _parse_json_content() -> Column:
    """Parse ``json_text`` into a map, preserving key order and duplicate keys; null if invalid."""
    json_text = F.col("json_text")
    return F.from_json(
        F.when(json_text.rlike(_FILE), json_text), "map<string, array<string>>"
    )


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file under ``path`` as one row of ``file_name`` and ``json_text``."""
    files_df = spark.read.text(path, wholetext=True).filter(F.col("value") != "")
    return files_df.select("_metadata.file_name", F.col("value").alias("json_text"))


def unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_lists` skips, each with a ``reason``."""
    json_text = F.col("json_text")
    reason = (
        F.when(json_text.isNull() | ~json_text.rlike(r"\S"), "empty")
        .when(~json_text.rlike(r"\}\s*+\z"), "cut_off")
        .otherwise("malformed")
    )
    return files_df.filter(_parse_json_content().isNull()).select(
        "file_name", reason.alias("reason")
    )


def report_unreadable(files_df: DataFrame) -> None:
    """Log the number of unreadable files and an example file name for each reason."""
    summary_df = (
        unreadable_files(files_df)
        .groupBy("reason")
        .agg(F.count("*"), F.min("file_name"))
    )
    for reason, count, example_file in summary_df.collect():
        log.warning(
            "skipping %d unreadable list files (%s), such as %s",
            count,
            reason,
            example_file,
        )


def parse_lists(files_df: DataFrame) -> DataFrame:
    """Return each customer's latest list, possibly empty, as ``customer_id`` and ``items``.

    Deduplicates by keeping the last entry, ordered by file name and then position in the file.
    Invalid customer IDs and null items are dropped.
    """
    entries_df = files_df.select(
        "file_name",
        F.posexplode_outer(_parse_json_content()).alias("position", "key", "items"),
    )
    lists_df = entries_df.filter(F.col("key").rlike(_CUSTOMER_KEY)).withColumn(
        "customer_id", F.col("key").try_cast("bigint")
    )
    latest_df = top_per_group(
        lists_df, ["customer_id"], [F.desc("file_name"), F.desc("position")], 1
    )
    return latest_df.select("customer_id", F.array_compact("items").alias("items"))


def list_rows(lists_df: DataFrame) -> DataFrame:
    """Explode lists into one row per item with ``customer_id``, ``rank`` and ``item_id``."""
    exploded_df = lists_df.select(
        "customer_id", F.posexplode("items").alias("position", "item_id")
    )
    return exploded_df.select(
        "customer_id", (F.col("position") + 1).alias("rank"), "item_id"
    )


def write_list_files(
    ranked_df: DataFrame, path: str, customers_per_file: int = CUSTOMERS_PER_FILE
) -> None:
    """Write ranked rows as JSON files of about ``customers_per_file`` customers each.

    ``ranked_df`` is evaluated twice, so pass a materialized DataFrame.
    """
    num_files = max(
        1, math.ceil(ranked_df.filter(F.col("rank") == 1).count() / customers_per_file)
    )
    lists_df = ranked_df.groupBy("customer_id").agg(collect_by_rank().alias("items"))
    map_entries = F.collect_list(F.struct(F.col("customer_id").cast("string"), "items"))
    documents_df = lists_df.groupBy(
        F.pmod(F.xxhash64("customer_id"), F.lit(num_files))
    ).agg(F.to_json(F.map_from_entries(map_entries)).alias("json_text"))
    documents_df.select("json_text").write.option("maxRecordsPerFile", 1).text(path)
