"""Tests for reading inputs whose column types and file names vary by exporter."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketwise import DataFolder
from basketwise.plans import items, loading
from basketwise.sources.schemas import SchemaMismatch
from basketwise.sources.tables import read_table
from tests.compare import rows
from tests.shops import arrow_table, make_purchase

MIDNIGHT = datetime(2024, 12, 5)
CHUNK_DATE = date(2024, 12, 5)
ROW = (1, "007", MIDNIGHT, 2.0, 0.1, CHUNK_DATE)


def write(path, table="purchases", options=None, **overrides):
    record = make_purchase(*ROW) | {"delivery_no": 1}
    if table == "purchase_feed":
        record["created_date"] = "2024-12-05"
    defaults = arrow_table(table, [record])
    pq.write_table(
        pa.table(dict(zip(defaults.column_names, defaults.columns)) | overrides),
        path,
        **options or {},
    )


@pytest.fixture
def abroad(session_with):
    return session_with({"spark.sql.session.timeZone": "Asia/Kathmandu"})


@pytest.mark.parametrize(
    "name", ["purchases.parquet", "purchase_history_daily_chunk_0.parquet"]
)
@pytest.mark.parametrize(
    ("integer", "decimal", "time"),
    [
        (pa.int64(), pa.decimal128(6, 2), pa.array([MIDNIGHT], pa.timestamp("ns"))),
        (
            pa.uint64(),
            pa.decimal128(38, 30),
            pa.array(["2024-12-05T00:00:00"], pa.large_string()),
        ),
        (pa.int8(), pa.decimal128(18, 17), pa.array([CHUNK_DATE])),
        (
            pa.uint32(),
            pa.decimal128(2, 1),
            pa.array([MIDNIGHT], pa.timestamp("ms", "UTC")),
        ),
    ],
    ids=["nanoseconds", "text", "date", "zoned"],
)
def test_compatible_types_are_cast_to_expected_schema(
    abroad, tmp_path, name, integer, decimal, time
):
    int_columns = {
        "customer_id": pa.array([1], integer),
        "quantity": pa.array([2], integer),
    }
    write(
        tmp_path / name,
        discount=pa.array([Decimal("0.1")], decimal),
        created_date=time,
        **int_columns,
    )
    assert read_table(abroad, tmp_path, "purchases").toArrow() == arrow_table(
        "purchases", [make_purchase(*ROW)]
    )


@pytest.mark.parametrize("int96", [False, True])
def test_nanosecond_timestamps_are_floored_to_microseconds(abroad, tmp_path, int96):
    options = {"use_deprecated_int96_timestamps": int96}
    write(
        tmp_path / "purchases.parquet",
        options=options,
        created_date=pa.array([-1], pa.timestamp("ns")),
    )
    assert rows(read_table(abroad, tmp_path, "purchases"), "created_date") == [
        (datetime(1969, 12, 31, 23, 59, 59, 999_999),)
    ]


def test_integer_timestamp_column_raises_schema_mismatch(spark, tmp_path):
    write(tmp_path / "purchases.parquet", created_date=pa.array([20241205]))
    with pytest.raises(
        SchemaMismatch, match="created_date should be timestamp_ntz but is bigint"
    ):
        items.best_sellers(spark, tmp_path)


@pytest.mark.parametrize(
    "time", ["2024-12-05", CHUNK_DATE, MIDNIGHT], ids=["text", "date", "timestamp"]
)
def test_feed_split_accepts_string_date_and_timestamp_types(abroad, tmp_path, time):
    write(
        tmp_path / "purchase_feed.parquet",
        "purchase_feed",
        created_date=pa.array([time]),
    )
    assert rows(loading.text_date_split(abroad, tmp_path)) == [
        (1, "007", MIDNIGHT, "val")
    ]


def test_consolidates_two_sources_for_downstream_jobs(spark, tmp_path):
    write(
        tmp_path / "north.purchase_history_daily_chunk_0.parquet",
        quantity=pa.array([2]),
    )
    for index, (delivery_no, time) in enumerate(
        [(1, "2024-12-04"), (2, "2024-12-05"), (2, "soon")]
    ):
        overrides = {
            "delivery_no": pa.array([delivery_no]),
            "created_date": pa.array([time]),
        }
        path = tmp_path / f"south.purchase_history_daily_chunk_{index}.parquet"
        write(path, "purchase_feed", **overrides)
    data = DataFolder(str(tmp_path), "north.", "south.")
    for _ in range(2):
        stored = loading.purchase_consolidation(spark, data, tmp_path / "out")
    null_date_row = (1, "007", None, 2.0, 0.1, CHUNK_DATE)
    assert rows(stored) == [(*null_date_row, "feed"), (*ROW, "feed"), (*ROW, "main")]
    assert rows(items.best_sellers(spark, tmp_path / "out")) == [(1, "007", 2)]
