"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "purchases": {
        "customer_id": "bigint",
        "item_id": "string",
        "created_date": "timestamp_ntz",
        "quantity": "double",
        "discount": "double",
        "chunk_date": "date",
    },
    "purchase_feed": {
        "customer_id": "bigint",
        "item_id": "string",
        "created_date": "string",
        "quantity": "double",
        "discount": "double",
        "chunk_date": "date",
        "delivery_no": "int",
    },
    "item_catalog": {
        "item_id": "string",
        "brand": "string",
        "category": "string",
        "age_group": "string",
        "price": "double",
        "gp": "double",
        "created_date": "timestamp_ntz",
        "description": "string",
    },
    "user_accounts": {
        "customer_id": "bigint",
        "created_date": "timestamp_ntz",
        "home_area": "string",
    },
    "ground_truth": {"customer_id": "bigint", "item_ids": "array<string>"},
    "prior_rec_files": {"file_name": "string", "json_text": "string"},
    "prior_submission": {"line_no": "bigint", "csv_text": "string"},
    "prior_ranker": {
        "tree_id": "bigint",
        "split_feature": "array<int>",
        "split_value": "array<double>",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "leaf_value": "array<double>",
    },
}

# Columns that do not affect recommendations. They are read as null if missing from an export.
OPTIONAL_COLUMNS = {
    "purchases": ["chunk_date"],
    "item_catalog": ["description"],
    "user_accounts": ["home_area"],
}


class SchemaMismatch(ValueError):
    """Raised when stored data does not match the declared schema."""


def schema_of(table: str, **type_overrides: str) -> str:
    """Return a table's declared schema as a DDL string, applying any column type overrides."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in (COLUMNS[table] | type_overrides).items()
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(array(cast(NULL AS struct<{schema}>))) LIMIT 0")
