"""Verify that partition sizes are bounded and data bucketed by customer is not reshuffled."""

import random
import re
from datetime import date, datetime

from basketwise.functions import parallel
from basketwise.operators import copurchase, history, transitions
from basketwise.periods import ALL_TIME, Period
from basketwise.plans.loading import input_validation_report
from basketwise.plans.shop import Shop
from basketwise.sources.tables import read_table
from basketwise.sources.workspace import materialize_bucketed
from tests.compare import rows
from tests.shops import history_of, make_purchase, write_shop


def test_grouping_by_bucket_key_avoids_shuffle(spark, shuffled_bytes):
    initial_tables = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(
        history_of(spark, {n: "AB" for n in range(50)}), "customer_id"
    )
    counts_df = (
        parallel.spread(bucketed_df, "customer_id").groupBy("customer_id").count()
    )
    assert shuffled_bytes(counts_df.collect) == 0
    assert sorted(rows(counts_df)) == [(n, 2) for n in range(50)]
    assert spark.catalog.listTables() == initial_tables


def test_partition_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    data_dir = write_shop(
        tmp_path / "a shop", purchases=[make_purchase(1, "A", "2024-12-05")]
    )
    monkeypatch.setattr(parallel, "STORED_BYTES_PER_TASK", 20)
    with parallel.sized_for(read_table(spark, data_dir, "purchases")):
        assert parallel.partition_count(spark) > parallel.task_count(spark)
    assert parallel.partition_count(spark) == parallel.task_count(spark)


def test_monthly_transitions_roll_up_to_period_counts(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    purchases = [
        make_purchase(
            rng.randrange(30), rng.choice("ABC"), f"2024-0{rng.randint(3, 7)}-01"
        )
        for _ in range(200)
    ]
    purchases_df = read_table(
        spark, write_shop(tmp_path, purchases=purchases), "purchases"
    )
    monkeypatch.setattr(history, "BUSY_ACCOUNT_ROWS", 7)
    split_dfs = history.materialize_by_customer(purchases_df)
    assert (
        0
        < split_dfs[0].count()
        == len(purchases) - split_dfs[1].count()
        < len(purchases)
    )
    event_dfs = [
        transitions.purchase_events(df, ALL_TIME, merged=False) for df in split_dfs
    ]
    monthly_df = transitions.monthly_transitions(*event_dfs)
    actual_df = transitions.transitions_within(
        monthly_df, date(2024, 4, 1), date(2024, 6, 1)
    )
    period = Period(datetime(2024, 3, 31), datetime(2024, 6, 30))
    expected_df = transitions.count_transitions(
        transitions.purchase_events(purchases_df, period)
    )
    assert sorted(rows(actual_df)) == sorted(rows(expected_df)) != []


def test_expanded_links_have_bounded_partition_size(spark, monkeypatch):
    history_df = materialize_bucketed(
        history_of(spark, {n: "ABCDE" for n in range(2000)}), "customer_id"
    )
    links = copurchase.outgoing_links(
        copurchase.strongest_links(copurchase.pair_supports(history_df))
    )
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 2000)
    expanded_df = copurchase.expand_history_links(history_df, links).selectExpr(
        "spark_partition_id() AS part"
    )
    partition_sizes = [size for _, size in rows(expanded_df.groupBy("part").count())]
    assert sum(partition_sizes) == 2000 * 5 * 5 and max(partition_sizes) < 3000


def test_duplicate_row_check_has_bounded_partition_size(
    spark, tmp_path, monkeypatch, capsys
):
    purchases = [make_purchase(n % 200, "A", "2024-12-05") for n in range(240)]
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 10)
    report_df = input_validation_report(
        spark, write_shop(tmp_path, purchases=purchases)
    )
    report_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(
        r"Exchange hashpartitioning\(.*chunk_date#\d+, (\d+)\)", plan
    ) == ["24"]
    assert ("repeated_row", 240, 40) in rows(report_df)


def test_full_run_does_not_reshuffle_history(spark, awkward_shop, shuffled_bytes):
    baskets_df = history.build_baskets(Shop(spark, awkward_shop, one_scan=True).history)
    assert shuffled_bytes(baskets_df.collect) == 0 < baskets_df.count()
