"""Tests for timestamps, JSON lists, submissions and chunk files. Malformed inputs are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketwise.operators.splits import split_by_time
from basketwise.plans import imports
from basketwise.sources import submission, warm_lists
from basketwise.sources.chunks import locate_chunks, write_chunks
from basketwise.sources.schemas import SchemaMismatch
from basketwise.sources.tables import DataFolder, read_table
from tests.compare import lists, rows
from tests.shops import arrow_table, make_dataframe, make_purchase

RANKED_SCHEMA = "customer_id bigint, rank int, item_id string"

VALID_TIMESTAMPS = {
    "2024-10-31 23:59:59": "hist",
    "2024-10-31T23:59:59.5": "recent",
    "2024-11-30 23:59:59.000001": "val",
    "2024-02-29": "hist",
    "2024-03-10 02:30:00": "hist",
    "0001-01-01": "hist",
    "9999-12-31 23:59:59.999999": "val",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-11",
    "2024-1-05",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    " 2024-11-05",
    "2024-11-05\n",
    "2024-11-05T",
    "2024-11-05 10:00",
    "2024-11-05 24:00:00",
    "2024-11-05 23:59:60",
    "2024-11-05 10:00:00Z",
    "2024-11-05 10:00:00.",
    "2024-11-05 10:00:00.1234567",
]
INVALID_JSON = [
    None,
    " ",
    "null",
    '[{"1": ["a"]}]',
    '{"1": ["a"], "2": ["b"',
    '{"1": ["a"]} {"2": ["b"]}',
    '{"1": ["a"], "2": null}',
    '{"1": ["a"], "guest": "b"}',
    '{"1": ["a", 1.0]}',
    '{"1": ["a", 1e3]}',
    '{"1": ["a", true]}',
    '{"1": [["a"]]}',
    '{"1": ["a",]}',
    '{"1": ["a"], "2": [007]}',
    '{"1": ["a"], "2": ["\\x"], "3": ["b"]}',
    '{"1": ["a"], "2": ["raw\nline"], "3": ["b"]}',
    "{'1': ['a']}",
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_timestamp_parsing_ignores_session_time_zone(session_with, zone):
    spark = session_with({"spark.sql.session.timeZone": zone})
    records = [(text, text) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]]
    actual_df = split_by_time(
        spark.createDataFrame(records, "text string, created_date string")
    )
    assert rows(actual_df) == sorted(
        (text, datetime.fromisoformat(text), split)
        for text, split in VALID_TIMESTAMPS.items()
    )


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_split_by_time_accepts_date_and_timestamp_columns(spark, kind):
    df = spark.sql(f"SELECT cast('2024-11-01' AS {kind}) AS sold")
    assert rows(split_by_time(df, column="sold")) == [(datetime(2024, 11, 1), "recent")]


def test_split_by_time_rejects_numeric_column(spark):
    with pytest.raises(TypeError, match="bigint"):
        split_by_time(spark.range(1), column="id")


def create_prior_rec_files_df(spark, texts):
    files = [
        {"file_name": f"{n:03d}.json", "json_text": text}
        for n, text in enumerate(texts)
    ]
    return make_dataframe(spark, "prior_rec_files", files)


def test_malformed_list_files_are_skipped_and_logged(spark, caplog):
    files_df = create_prior_rec_files_df(spark, INVALID_JSON)
    assert rows(warm_lists.parse_lists(files_df)) == []
    assert warm_lists.unreadable_files(files_df).count() == len(INVALID_JSON)
    warm_lists.report_unreadable(files_df)
    assert "skipping 2 unreadable list files (empty)" in caplog.text


def test_parse_lists_keeps_latest_list_per_customer(spark):
    texts = [
        '{"1": ["old"], "2": ["old"], "1234567890123456789": ["long"], "-3": ["sign"]}',
        '{"1": ["a"], "2": [], "1": ["b"], "01": ["007", null, 7, -5, "007", "\\u00e9\\"]"]}',
        '\n{"\\u0034" : [ 123456789012345678901234567890 ] , "5 ": ["blank"]}\n',
    ]
    assert rows(warm_lists.parse_lists(create_prior_rec_files_df(spark, texts))) == [
        (1, ["007", "7", "-5", "007", 'é"]']),
        (2, []),
        (4, ["123456789012345678901234567890"]),
    ]


def test_large_list_files_are_not_truncated(spark):
    text = json.dumps({n: ["a\\"] * (100_000 if n == 0 else 2) for n in range(50_000)})
    parsed_df = warm_lists.parse_lists(create_prior_rec_files_df(spark, [text]))
    assert warm_lists.list_rows(parsed_df).count() == 199_998


def test_lists_round_trip_through_json_files(spark, tmp_path):
    entries = [
        (c, *entry) for c in range(30) for entry in enumerate(["007", 'a"\n', ""], 1)
    ]
    ranked_df = spark.createDataFrame(entries, RANKED_SCHEMA)
    warm_lists.write_list_files(ranked_df, f"{tmp_path}/lists", customers_per_file=3)
    documents = [json.loads(path.read_text()) for path in tmp_path.glob("lists/part-*")]
    assert len(documents) > 5 and sum(map(len, documents)) == 30
    files_df = warm_lists.read_list_files(spark, f"{tmp_path}/lists")
    assert rows(warm_lists.list_rows(warm_lists.parse_lists(files_df))) == entries


def test_submission_parses_valid_lines_and_rejects_malformed_lines(spark, caplog):
    accepted = ["1,old", '"1","a  b,c ""d"" "', "002,007 007", "3,x", "3,", '4,""']
    rejected = [
        None,
        "",
        "5",
        "5,a,b",
        " 5,a",
        '5,a"',
        '5,"a"b',
        '"5,a',
        "1" * 19 + ",a",
        "٥,a",
    ]
    texts = [submission.HEADER, *accepted, *rejected]
    lines = [
        {"line_no": line_no, "csv_text": text} for line_no, text in enumerate(texts)
    ]
    parsed_df = submission.parse_lines(make_dataframe(spark, "prior_submission", lines))
    assert [text for _, text in rows(submission.rejected_lines(parsed_df))] == rejected
    assert rows(
        submission.submission_rows(submission.get_latest_records(parsed_df))
    ) == [
        (1, 1, "a"),
        (1, 3, "b,c"),
        (1, 4, '"d"'),
        (2, 1, "007"),
        (2, 2, "007"),
    ]
    submission.report_rejected(parsed_df)
    assert "skipping 10 rejected submission lines, the first at line 7" in caplog.text


def test_imports_lists_and_submissions_from_raw_files(session_with, tmp_path):
    spark = session_with({"spark.sql.files.maxPartitionBytes": "300"})
    (tmp_path / "prior_rec_files.json").write_text('{"1": [\n"007"]}')
    assert rows(imports.warm_lists_import(spark, str(tmp_path))) == [(1, 1, "007")]

    lines = [f"{number % 2},item{number}" for number in range(150)]
    (tmp_path / "prior_submission.csv").mkdir()
    for file_name, file_lines in (("a.csv", lines[:10]), ("b.csv", lines[10:])):
        (tmp_path / "prior_submission.csv" / file_name).write_text(
            "\n".join(file_lines)
        )
    assert [
        text for _, text in rows(read_table(spark, str(tmp_path), "prior_submission"))
    ] == lines
    imported_df = imports.submission_import(spark, str(tmp_path))
    assert lists(imported_df) == {0: ["item148"], 1: ["item149"]}


def test_edge_case_item_ids_round_trip_through_submission(spark, tmp_path):
    ids = [
        "007",
        "1e5",
        "a,b",
        'q"t',
        '"',
        "back\\",
        "\ttab\t",
        "l\nf",
        "c\r\nr\r",
        "#",
        "null",
    ]
    expected = {n: [item] for n, item in enumerate(ids)} | {5_000_000_000_001: ids}
    entries = [
        (c, rank, item) for c in expected for rank, item in enumerate(expected[c], 1)
    ]
    submission_df = submission.to_submission(
        spark.createDataFrame(entries, RANKED_SCHEMA)
    )
    submission.publish_submission(submission_df.limit(1), str(tmp_path))
    published_df = submission.publish_submission(submission_df, str(tmp_path))
    assert lists(submission.submission_rows(published_df)) == expected


def test_write_chunks_preserves_rows_and_partitions_by_day(
    spark, awkward_shop, tmp_path
):
    purchases_df = read_table(spark, awkward_shop, "purchases")
    output_dir = tmp_path / "with space"
    write_chunks(purchases_df, str(output_dir), "purchases")
    files = list(output_dir.glob("purchase_history_daily_chunk_*.parquet"))
    assert {len(pq.read_table(path)["chunk_date"].unique()) for path in files} == {1}
    assert rows(read_table(spark, str(output_dir), "purchases")) == rows(purchases_df)
    with pytest.raises(FileExistsError):
        write_chunks(purchases_df, str(output_dir), "purchases")


@pytest.mark.parametrize(
    ("damage", "column"),
    [
        (lambda chunk: chunk.drop("discount"), "discount"),
        (lambda chunk: chunk.set_column(1, "item_id", pa.array([7])), "item_id"),
        (lambda chunk: chunk.append_column("till", pa.array([3])), "till"),
    ],
)
def test_inconsistent_chunk_raises_schema_mismatch(spark, tmp_path, damage, column):
    chunk = arrow_table("purchases", [make_purchase(1, "A", "2024-11-05")])
    for index, table in enumerate([chunk, damage(chunk), chunk]):
        pq.write_table(
            table, tmp_path / f"purchase_history_daily_chunk_{index}.parquet"
        )
    with pytest.raises(SchemaMismatch, match=f"chunk_1.parquet.*{column}"):
        locate_chunks(spark, str(tmp_path), "purchases")


def test_read_table_widens_types_parses_timestamps_and_drops_extra_columns(
    spark, tmp_path
):
    chunk = {
        "till": [3, 4],
        "customer_id": pa.array([1, 2], pa.int32()),
        "item_id": ["007", "A"],
        "created_date": ["2024-11-05 10:00:00", "soon"],
        "quantity": pa.array([2, 1], pa.int32()),
        "discount": pa.array([0.5, 0], pa.float32()),
    }
    pq.write_table(
        pa.table(chunk), tmp_path / "north.purchase_history_daily_chunk_0.parquet"
    )
    assert rows(
        read_table(spark, DataFolder(str(tmp_path), "north."), "purchases")
    ) == [
        (1, "007", datetime(2024, 11, 5, 10), 2.0, 0.5, None),
        (2, "A", None, 1.0, 0.0, None),
    ]


def test_chunks_missing_required_column_raise_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"customer_id": [1]}), tmp_path / "user_chunk_0.parquet")
    with pytest.raises(
        SchemaMismatch, match="created_date should be timestamp_ntz but is missing"
    ):
        locate_chunks(spark, str(tmp_path), "user_accounts")


def test_missing_chunks_log_warning(spark, tmp_path, caplog):
    assert locate_chunks(spark, str(tmp_path), "user_accounts") is None
    assert f"no file with prefix 'user_chunk_' in {tmp_path}" in caplog.text


def test_read_table_validates_schema(spark, tmp_path):
    pq.write_table(pa.table({"customer_id": ["1"]}), tmp_path / "ground_truth.parquet")
    with pytest.raises(SchemaMismatch, match="customer_id should be bigint.*item_ids"):
        read_table(spark, str(tmp_path), "ground_truth")
