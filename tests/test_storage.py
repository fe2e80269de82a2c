"""Tests for output storage: overwrites, upserts and interrupted writes."""

from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest

from basketwise.functions.parallel import run_concurrently
from basketwise.operators.stores import DeliveryStore, ListStore
from basketwise.periods import Cutoffs
from basketwise.plans.loading import purchase_time_split
from basketwise.sources.versions import (
    current_path,
    new_version,
    publish,
    read_published,
)
from basketwise.sources.workspace import (
    materialize_and_clean_up,
    materialize,
    drop_scratch_tables,
    shared_folder,
)
from tests.compare import rows
from tests.shops import make_dataframe, make_purchase, write_shop


def test_uncommitted_version_is_invisible_and_existing_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    first_version = publish(spark.range(1), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), new_version(spark, str(tmp_path)) as path:
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt
    assert read_published(spark, str(tmp_path)).count() == 1
    publish(spark.range(3), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3
    assert first_version.count() == 1 and (tmp_path / "notes.txt").exists()


def test_time_split_replaces_previous_output_and_partitions_are_readable(
    spark, tmp_path
):
    purchases = [
        make_purchase(month, "A", f"2024-{month}-05") for month in (10, 11, 12)
    ]
    data_dir = write_shop(tmp_path / "data", purchases=purchases)
    purchase_time_split(spark, data_dir, tmp_path)
    later_cutoffs = Cutoffs(datetime(2024, 11, 30), datetime(2024, 12, 31))
    purchase_time_split(spark, data_dir, tmp_path, later_cutoffs)
    stored = read_published(spark, f"{tmp_path}/splits")
    assert rows(stored, "customer_id", "split") == [
        (10, "hist"),
        (11, "hist"),
        (12, "recent"),
    ]
    partition = spark.read.parquet(
        f"{current_path(spark, f'{tmp_path}/splits')}/split=recent"
    )
    assert rows(partition, "customer_id") == [(12,)]


def test_scratch_tables_are_written_to_shared_folder(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_cleanup_only_drops_scratch_tables_from_current_run(spark, tmp_path):
    def exists(df):
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    outer, inner = materialize(spark.range(1)), []
    published = publish(spark.range(1), str(tmp_path))

    def build_result():
        inner.extend(run_concurrently(spark, lambda: materialize(outer)))
        return inner[0]

    result = materialize_and_clean_up(spark, build_result)
    drop_scratch_tables(published, outer.select("id"))
    assert list(map(exists, (outer, published, result, *inner))) == [
        True,
        True,
        True,
        False,
    ]
    drop_scratch_tables(outer)
    assert not exists(outer) and result.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_delivery_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_delivery(day, delivery_no, items):
        chunk = {"chunk_date": date(2024, 12, day), "delivery_no": delivery_no}
        return [chunk | {"item_id": item} for item in items]

    initial = make_delivery(1, 1, ["gone", "kept"]) + make_delivery(
        2, 1, ["same", "same", None]
    )
    redelivered = make_delivery(1, 3, ["kept", "added"]) + make_delivery(
        1, 2, ["outranked"]
    )
    for attempt, batches in enumerate(permutations([initial, redelivered])):
        store = DeliveryStore(spark, f"{tmp_path}/{attempt}")
        for batch in (*batches, batches[0]):
            store.merge(make_dataframe(spark, "purchase_feed", batch))
        stored = rows(store.read(), "item_id", "delivery_no")
        assert stored == [
            (None, 1),
            ("added", 3),
            ("kept", 3),
            ("same", 1),
            ("same", 1),
        ]


def test_upserting_shorter_list_fully_replaces_existing_list(spark, tmp_path):
    def make_ranked_lists(lists):
        records = [
            (c, *entry) for c, items in lists.items() for entry in enumerate(items, 1)
        ]
        return spark.createDataFrame(
            records, "customer_id bigint, rank int, item_id string"
        )

    store = ListStore(spark, str(tmp_path))
    store.merge(make_ranked_lists({1: "abc", 2: "dd"}))
    store.merge(make_ranked_lists({1: "x", 3: "y"}))
    expected = [
        (1, 1, "x", "replaced"),
        (2, 1, "d", "kept"),
        (2, 2, "d", "kept"),
        (3, 1, "y", "added"),
    ]
    assert rows(store.read()) == expected
    store.merge(make_ranked_lists({1: "x", 3: "y"}))
    assert rows(store.read().drop("status")) == [row[:3] for row in expected]
