"""Tests that streaming results match batch results despite out-of-order input and interruptions."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from basketwise.plans import customers_sql, links, streams_sql
from basketwise.sources.tables import read_table
from basketwise.streaming.base import ROCKSDB_STATE_CONF
from basketwise.streaming.customers import (
    HistoryStream,
    ProfileStream,
    SuggestionStream,
)
from basketwise.streaming.ingest import SplitStream
from basketwise.streaming.items import PopularityStream, WeeklyBestSellerStream
from tests.compare import assert_same_table, lists, rows, run_sql
from tests.shops import arrow_table, make_purchase

SQL_BY_STREAM = {
    SplitStream: streams_sql.SPLIT_CHUNK_COUNTS,
    HistoryStream: streams_sql.CUSTOMER_HISTORY,
    ProfileStream: customers_sql.DATED_PROFILES,
    PopularityStream: streams_sql.POPULARITY_SCORES,
    WeeklyBestSellerStream: streams_sql.WEEKLY_BEST_SELLERS,
    SuggestionStream: streams_sql.TRIGGERED_SUGGESTIONS,
}


def ingest_lines(stream, input_dir, records):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("purchases", records),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    stream.catch_up(str(input_dir))


def test_cluster_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("basketwise.streaming.base.is_local", lambda _: False)
    ingest_lines(
        HistoryStream(spark, str(tmp_path)),
        tmp_path / "in",
        [make_purchase(1, "a", "2024-12-02")],
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_weekly_best_sellers_retain_counts_for_items_outside_top_n(spark, tmp_path):
    stream = WeeklyBestSellerStream(spark, str(tmp_path), limit=1)
    sunday = "2024-12-01 23:59:59.999999"
    monday = "2024-12-02"
    first_batch = [
        *[make_purchase(None, item, sunday) for item in "aaabb"],
        make_purchase(1, "c", monday),
    ]
    ingest_lines(stream, tmp_path / "inbox", first_batch)
    ingest_lines(stream, tmp_path / "inbox", [make_purchase(2, "b", sunday)] * 2)
    by_week = lists(stream.result(), "week_start")
    assert by_week == {date(2024, 11, 25): ["b"], date(2024, 12, 2): ["c"]}


def test_multi_file_table_is_replayed_in_place(spark, awkward_shop, tmp_path):
    purchases = read_table(spark, awkward_shop, "purchases")
    purchases.repartition(6).write.parquet(f"{tmp_path}/purchases.parquet")
    stream = HistoryStream(spark, f"{tmp_path}/stream")
    result = stream.replay(str(tmp_path))
    assert_same_table(
        result.toArrow(), run_sql(SQL_BY_STREAM[HistoryStream], awkward_shop)
    )
    assert (
        stream.table.last_batch() == 2 and not (tmp_path / "stream" / "replay").exists()
    )


def test_stream_rejects_changed_source_path(spark, tmp_path):
    stream = SplitStream(spark, str(tmp_path))
    ingest_lines(stream, tmp_path / "here", [make_purchase(1, "a", "2024-12-02")])
    with pytest.raises(ValueError, match="follows other files"):
        ingest_lines(stream, tmp_path / "there", [make_purchase(1, "a", "2024-12-02")])
