"""End-to-end recommender tests. Output must match the reference SQL run with the saved model."""

import csv
import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketwise.operators.diagnostics import backtest_link_settings
from basketwise.operators.history import customer_items
from basketwise.periods import Cutoffs
from basketwise.plans import evaluation_sql, full_runs, serving_sql
from basketwise.plans.shop import Shop
from basketwise.settings import (
    TRIED_LINK_COUNTS,
    TRIED_SUPPORTS,
    Boosting,
    ListSettings,
)
from basketwise.sources.tables import read_table
from basketwise.sources.versions import current_path, read_published, list_versions
from basketwise.sources.workspace import new_scratch_path
from tests.compare import assert_same_table, lists, rows, run_sql
from tests.shops import (
    arrow_table,
    generate_edge_case_tables,
    make_purchase,
    write_shop,
)

FAST_BOOSTING = Boosting(trees=15)


def list_output_files(spark, output_dir, pattern):
    return sorted(
        Path(current_path(spark, str(output_dir)).removeprefix("file:")).glob(pattern)
    )


def get_expected_recommendations(spark, data_dir, output_dir, warm_sql):
    """Compute warm lists in SQL with the run's model, plus cold-start lists for other targets."""
    reference_dir = shutil.copytree(data_dir, output_dir / "with_model")
    model_df = read_published(spark, f"{output_dir}/model")
    pq.write_table(model_df.toArrow(), reference_dir / "prior_ranker.parquet")
    pq.write_table(
        arrow_table("prior_rec_files", []), reference_dir / "prior_rec_files.parquet"
    )
    sql = f"""
    WITH warm AS (FROM ({warm_sql}) SEMI JOIN ground_truth USING (customer_id))
    FROM warm
    UNION ALL
    SELECT *, NULL FROM ({serving_sql.COLD_START_RECOMMENDATIONS})
    ANTI JOIN warm USING (customer_id) WHERE rank <= 12
    """
    return run_sql(sql, reference_dir)


def read_submission(spark, output_dir):
    predictions = {}
    for path in list_output_files(spark, output_dir / "submission", "*.csv"):
        header, *records = csv.reader(path.read_text().splitlines())
        assert header == ["customer_id", "prediction"]
        predictions |= {
            int(customer): prediction.split(" ") for customer, prediction in records
        }
    return predictions


def test_link_boosted_run(spark, awkward_shop, tmp_path):
    result_df = full_runs.link_boosted_full_run(spark, awkward_shop, tmp_path)
    warm_sql = f"""
    SELECT customer_id, rank, item_id, if(linked, 'warm_linked', 'warm_pool') AS source, score
    FROM ({serving_sql.LINK_BOOSTED_RECOMMENDATIONS})
    """
    assert_same_table(
        result_df.toArrow(),
        get_expected_recommendations(spark, awkward_shop, tmp_path, warm_sql),
    )
    assert read_submission(spark, tmp_path) == lists(result_df)

    row_counts = {
        "splits": 1,
        "feature_density": 1,
        "feature_importance": 3,
        "precision_by_segment": 8,
    }
    reports = {
        name: read_published(spark, f"{tmp_path}/reports/{name}") for name in row_counts
    }
    assert {
        name: report_df.count() for name, report_df in reports.items()
    } == row_counts
    overall_precision_df = reports["precision_by_segment"].filter(
        "eval_mode = 'with_repurchase' and segment = 'all'"
    )
    assert overall_precision_df.first().customers == len(
        generate_edge_case_tables()["ground_truth"]
    )


def test_selector_run_resumes_after_each_failure(
    spark, awkward_shop, tmp_path, monkeypatch
):
    def run_pipeline(*failing_steps):
        with monkeypatch.context() as patch:
            for step in failing_steps:
                patch.setattr(f"basketwise.plans.full_runs.{step}", lambda *_: 1 / 0)
            return full_runs.selector_full_run(spark, awkward_shop, tmp_path)

    for steps in (
        ["ranker.feature_importance"],
        ["ranker.fit_ranker", "selector_warm"],
    ):
        with pytest.raises(ZeroDivisionError):
            run_pipeline(*steps)
    result_df = run_pipeline("ranker.fit_ranker")
    reports = [
        path.name
        for path in tmp_path.glob("reports/*")
        if list_versions(spark, str(path))
    ]
    assert len(reports) == 5 and len(list_versions(spark, f"{tmp_path}/model")) == 1
    assert rows(run_pipeline("_train", "selector_warm")) == rows(result_df)

    warm_sql = f"""
    SELECT customer_id, rank, item_id, 'warm' AS source, score
    FROM ({serving_sql.SELECTOR_RECOMMENDATIONS})
    """
    assert_same_table(
        result_df.toArrow(),
        get_expected_recommendations(spark, awkward_shop, tmp_path, warm_sql),
    )
    assert read_submission(spark, tmp_path) == lists(result_df)
    files = list_output_files(spark, tmp_path / "warm_lists", "json/part-*")
    saved = {
        int(c): items
        for path in files
        for c, items in json.loads(path.read_text()).items()
    }
    assert saved == lists(result_df.filter("source = 'warm'"))
    assert read_published(spark, f"{tmp_path}/reports/warm_precision").count() == 2


def test_tuning_selects_and_serves_setting_with_most_hits(spark, tmp_path):
    """Two November buyers of A and B predict customer 3's December B only at min_support=2. At that
    threshold, two December buyers of C and D give customer 7 a link that the default excludes.
    """
    november_baskets = {1: "AB", 2: "AB", 3: "A"}
    december_baskets = {3: "B", 4: "B", 5: "CD", 6: "CD", 7: "C"}
    purchases = [
        make_purchase(customer, item, f"2024-{month}-05")
        for month, baskets in ((11, november_baskets), (12, december_baskets))
        for customer in baskets
        for item in baskets[customer]
    ]
    data_dir = write_shop(
        tmp_path / "data",
        purchases=purchases,
        item_catalog=[{"item_id": "C"}],
        ground_truth=[{"customer_id": 7}],
    )
    result_df = full_runs.link_tuning_and_rollout(
        spark, data_dir, tmp_path, boosting=FAST_BOOSTING, k=1
    )
    assert rows(result_df.drop("score")) == [(7, 1, "D", "warm_linked", 2, 6, 1)]
    assert rows(read_published(spark, f"{tmp_path}/link_settings")) == [
        (2, 6, 1, 1, 0.1)
    ]
    assert read_published(spark, f"{tmp_path}/reports/link_settings").count() == 12


def test_backtest_hits_match_sql_for_each_setting(spark, medium_shop):
    shop = Shop(spark, medium_shop)
    train_df = customer_items(shop.purchases, shop.cutoffs.recent)
    trials_df = backtest_link_settings(
        train_df, shop.history, TRIED_SUPPORTS, TRIED_LINK_COUNTS
    )
    expected = run_sql(evaluation_sql.LINK_SETTING_HITS, medium_shop)
    assert_same_table(trials_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("run", "scans"),
    [(full_runs.link_boosted_full_run, 1), (full_runs.selector_full_run, 2)],
)
def test_purchases_are_scanned_at_most_twice(
    spark, awkward_shop, tmp_path, monkeypatch, run, scans
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_instrumented_table(session, data_dir, name):
        df = read_table(session, data_dir, name)
        return df.mapInArrow(count_rows, df.schema) if name == "purchases" else df

    monkeypatch.setattr(full_runs, "read_table", read_instrumented_table)
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    result_df = run(
        spark, awkward_shop, tmp_path, boosting=FAST_BOOSTING, lists=ListSettings(k=4)
    )
    assert rows_read.value == scans * len(generate_edge_case_tables()["purchases"])
    assert max(map(len, lists(result_df.dropna(subset="score")).values())) == 4
    assert set(scratch_dir.iterdir()) == initial_paths


def test_run_recomputes_when_input_changes(spark, tmp_path, caplog):
    ground_truth = [{"customer_id": 1, "item_ids": ["A"]}]
    for item in ("A", "B"):
        purchases = [make_purchase(1, item, "2024-12-05")]
        data_dir = write_shop(
            tmp_path / "data", purchases=purchases, ground_truth=ground_truth
        )
        Path(data_dir, "user_accounts.parquet").unlink()
        result_df = full_runs.selector_full_run(
            spark, data_dir, tmp_path / "out", boosting=FAST_BOOSTING
        )
        assert lists(result_df) == {1: [item]}
    assert len(list_versions(spark, f"{tmp_path}/out/model")) == 2
    assert "input table user_accounts is missing" in caplog.text


def test_rejects_missing_inputs_and_out_of_order_cutoffs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="purchases"):
        full_runs.link_boosted_full_run(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lies after"):
        Cutoffs(datetime(2024, 2, 1), datetime(2024, 1, 1))
