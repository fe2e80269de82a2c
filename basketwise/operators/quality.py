"""Data quality checks for defects that downstream steps would silently ignore."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.parallel import spread
from basketwise.functions.reports import build_report_rows, total, union_all
from basketwise.settings import ATTRIBUTES, SUBMISSION_ITEMS
from basketwise.sources.submission import (
    get_latest_records,
    rejected_lines,
    submission_rows,
)


def _build_check_report(
    df: DataFrame, failures: dict[str, Column], **common_cols: Column
) -> DataFrame:
    rows = [
        {"check_name": name, **common_cols, "failed": failed}
        for name, failed in failures.items()
    ]
    return build_report_rows(df, rows)


def _count_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("copies"))


def _count_purchase_copies(purchases: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row. Nearly all rows are unique, so map-side aggregation
    would hold a task's entire input; repartition into partitions of bounded size first.
    """
    keys = "customer_id", "item_id", "created_date", "chunk_date"
    return _count_by_keys(
        spread(purchases, *keys, work=purchases.count()), *purchases.columns
    )


def _check_foreign_key(
    purchases: DataFrame, dimension: DataFrame, key: str, name: str
) -> DataFrame:
    """Count null and orphaned foreign keys. Pre-aggregate so a hot key cannot skew the join."""
    known_keys = dimension.select(key, F.lit(True).alias("known")).distinct()
    failures = {
        f"null_{name}": total("copies", F.isnull(key)),
        f"unknown_{name}": total("copies", F.isnotnull(key) & F.isnull("known")),
    }
    key_counts = _count_by_keys(purchases, key).join(known_keys, key, "left")
    return _build_check_report(key_counts, failures, checked=total("copies"))


def validate_inputs(
    purchases: DataFrame, catalog: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the ``checked`` and ``failed`` row counts for each ``check_name``."""
    duplicate_count = total("copies") - F.count("*")
    purchase_failures = {
        "null_date": total("copies", F.isnull("created_date")),
        "late_row": total(
            "copies", F.col("chunk_date") > F.col("created_date").cast("date")
        ),
        "repeated_row": duplicate_count,
    }
    item_failures = {
        "null_attribute": F.count_if(reduce(or_, map(F.isnull, ATTRIBUTES))),
        "null_price": F.count_if(F.isnull("price")),
        "null_gp": F.count_if(F.isnull("gp")),
        "repeated_item": F.count("*") - F.count_distinct(F.struct("item_id")),
    }
    account_failures = {"repeated_customer": duplicate_count}
    checked = total("copies")
    return union_all(
        [
            _check_foreign_key(purchases, accounts, "customer_id", "customer"),
            _check_foreign_key(purchases, catalog, "item_id", "item"),
            _build_check_report(
                _count_purchase_copies(purchases), purchase_failures, checked=checked
            ),
            _build_check_report(catalog, item_failures, checked=F.count("*")),
            _build_check_report(
                _count_by_keys(accounts, "customer_id"),
                account_failures,
                checked=checked,
            ),
        ]
    )


def validate_submission(
    parsed: DataFrame,
    targets: DataFrame,
    catalog: DataFrame,
    max_items: int = SUBMISSION_ITEMS,
) -> DataFrame:
    """Count the lines or customers in a parsed submission that ``failed`` each ``check_name``."""
    customer_stats = (
        submission_rows(get_latest_records(parsed))
        .join(catalog.select("item_id", F.lit(True).alias("known")), "item_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("item_id").alias("items"),
            F.count("known").alias("known"),
        )
        .join(
            targets.select("customer_id", F.lit(True).alias("target")),
            "customer_id",
            "full",
        )
    )
    list_failures = {
        "missing_target": F.count_if(F.isnull("entries")),
        "not_a_target": F.count_if(F.isnull("target")),
        "too_many_items": F.count_if(F.col("entries") > max_items),
        "repeated_item": F.count_if(F.col("entries") > F.col("items")),
        "unknown_item": F.count_if(F.col("entries") > F.col("known")),
    }
    duplicate_count = F.count_if(F.isnotnull("customer_id") & (F.col("copies") > 1))
    return union_all(
        [
            _build_check_report(
                rejected_lines(parsed), {"rejected_line": F.count("*")}
            ),
            _build_check_report(
                _count_by_keys(parsed, "customer_id"),
                {"repeated_customer": duplicate_count},
            ),
            _build_check_report(customer_stats, list_failures),
        ]
    )
