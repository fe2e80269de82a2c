"""Test candidates, recommendations and evaluation against hand-computed results for six items.

Since November, items rank by popularity as follows: A (5 purchases, 4 buyers), B (4, 4), C (2, 2),
then D and E tied at (1, 1). F has no purchases, and Z is missing from the catalog. In December,
customers 1, 2 and 3 buy both A and B, creating the only co-purchase link. The single-tree model
scores an item 3/4 if the customer bought its brand in December, and 1/2 otherwise.
"""

from datetime import date, datetime
from math import log

import pytest
from pytest import approx

from basketwise.plans import (
    candidates,
    evaluation,
    imports,
    items,
    loading,
    serving,
    staged,
)
from basketwise.plans.serving import selector_recommendations
from tests.compare import lists, rows
from tests.shops import make_purchase, write_shop

ITEM_COLUMNS = ("item_id", "brand", "category", "price", "gp", "created_date")
ITEMS = [
    ("A", "b1", "c1", 10, 5, None),
    ("B", "b2", "c2", 20, 9, None),
    ("C", "b2", "c1", 12, None, None),
    ("D", "b1", "c2", 11, 9, None),
    ("E", None, "c1", 13, 1, None),
    ("F", None, None, None, 2, datetime(2024, 12, 20)),
]
PURCHASES = [
    (1, "A", "2024-11-10"),
    (5, "B", "2024-11-11"),
    (5, "C", "2024-11-12", 1, 0.5),
    (6, "E", "2024-11-13"),
    *((customer, "A", "2024-12-01") for customer in (1, 2, 3, 4)),
    *((customer, "B", "2024-12-02") for customer in (1, 2, 3)),
    (2, "C", "2024-12-03"),
    (3, "D", "2024-12-03"),
    (8, "Z", "2024-12-04", 1, 0, date(2024, 12, 9)),
    (None, None, None),
    (None, None, None),
]
GROUND_TRUTH = {
    1: ["A", "D", "F"],
    4: ["B", "Q", "Z", "B", None],
    5: ["A", "E"],
    7: None,
}
STUMP = {
    "tree_id": 0,
    "split_feature": [1, 0, 0],
    "split_value": [0.5, 0, 0],
    "left_child": [1, -1, -1],
    "right_child": [2, -1, -1],
    "leaf_value": [0, 0, log(3)],
}
SUBMISSION_LINES = [
    "customer_id,prediction",
    "1,A",
    "1,D D",
    "oops",
    f"9,{' '.join('ABCDEFGHIJKLM')}",
]
HIGH, LOW = approx(0.75), approx(0.5)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        item_catalog=[dict(zip(ITEM_COLUMNS, item), age_group="any") for item in ITEMS],
        purchases=[make_purchase(*row) for row in PURCHASES],
        user_accounts=[{"customer_id": customer} for customer in (1, 1, 2, 3, 4, 5)],
        ground_truth=[
            {"customer_id": customer, "item_ids": item_ids}
            for customer, item_ids in GROUND_TRUTH.items()
        ],
        prior_ranker=[STUMP],
        prior_rec_files=[
            {"file_name": "old", "json_text": '{"1": ["F", "007", "F"], "5": []}'}
        ],
        prior_submission=[
            {"line_no": n, "csv_text": text} for n, text in enumerate(SUBMISSION_LINES)
        ],
    )


def collect_lists_as_strings(df):
    return {customer: "".join(item_ids) for customer, item_ids in lists(df).items()}


def test_collaborative_candidates(spark, shop):
    actual = collect_lists_as_strings(candidates.collaborative_candidates(spark, shop))
    assert actual == {1: "CDE", 2: "DE", 3: "CE", 4: "BCDE", 5: "ADE", 6: "AC"}


def test_content_candidates(spark, shop):
    """Price bands are inclusive (customer 4, item E); null brands never match (customer 6)."""
    actual = collect_lists_as_strings(candidates.content_candidates(spark, shop))
    assert actual == {1: "CDE", 2: "DE", 3: "CE", 4: "CDE", 5: "DE", 6: "AC"}


def test_business_candidates_interleave_rules(spark, shop):
    assert rows(items.business_candidates(spark, shop)) == [
        (1, "C", "promoted"),
        (2, "F", "new_arrival"),
        *((rank, item, "high_margin") for rank, item in enumerate("BDAE", 3)),
    ]


def test_unified_candidates_deduplicate_by_strategy_priority(spark, shop):
    strategy_by_code = {"c": "collaborative", "r": "reorder", "b": "business"}
    assert rows(candidates.unified_candidates(spark, shop)) == [
        (customer, item, strategy_by_code[code])
        for customer, codes in {1: "rbcccb", 4: "rccccb"}.items()
        for item, code in zip("ABCDEF", codes)
    ]


def test_link_candidate_pool(spark, shop):
    linked = {1: "AB", 2: "AB", 3: "AB", 4: "B"}
    assert rows(candidates.link_candidate_pool(spark, shop)) == [
        (customer, item, item in linked[customer], True)
        for customer in linked
        for item in "ABCDZ"
    ]


def test_link_boosted_recommendations(spark, shop):
    actual = serving.link_boosted_recommendations(spark, shop)
    assert collect_lists_as_strings(actual) == {1: "CDZ", 2: "DZ", 3: "CZ", 4: "BDCZ"}
    assert rows(actual.filter("customer_id = 4"), "rank", "linked", "score") == [
        (1, True, approx(100.5)),
        (2, False, HIGH),
        (3, False, LOW),
        (4, False, LOW),
    ]


def test_popular_pool_recommendations(spark, shop):
    actual = collect_lists_as_strings(serving.popular_pool_recommendations(spark, shop))
    assert actual == {1: "CDZ", 2: "DZ", 3: "CZ", 4: "DBCZ"}


def test_selector_recommendations(spark, shop):
    assert collect_lists_as_strings(selector_recommendations(spark, shop)) == {
        1: "ABCDEF",
        4: "ADBCEF",
    }


def test_cold_start_recommendations_and_submission_export(spark, shop):
    assert rows(serving.cold_start_recommendations(spark, shop)) == [
        (4, 1, "A", "repurchase"),
        (4, 2, "B", "linked"),
        *(
            (c, rank, item, "popular")
            for c in (5, 7)
            for rank, item in enumerate("ABCDZ", 1)
        ),
    ]
    submission = dict(rows(serving.submission_export(spark, shop)))
    assert submission == {"1": "F 007", "4": "A B", "5": "A B C D Z", "7": "A B C D Z"}


def test_input_validation(spark, shop):
    assert {
        row[0]: row[1:] for row in rows(loading.input_validation_report(spark, shop))
    } == {
        **dict.fromkeys(
            ["null_customer", "null_item", "null_date", "unknown_customer"], (16, 2)
        ),
        **dict.fromkeys(["unknown_item", "late_row", "repeated_row"], (16, 1)),
        "null_attribute": (6, 2),
        "null_price": (6, 1),
        "null_gp": (6, 1),
        "repeated_item": (6, 0),
        "repeated_customer": (6, 1),
    }


def test_submission_validation(spark, shop):
    single_violation_checks = ["rejected_line", "repeated_customer", "not_a_target"]
    single_violation_checks += ["too_many_items", "repeated_item", "unknown_item"]
    actual = dict(rows(imports.submission_validation_report(spark, shop)))
    assert actual == {"missing_target": 3, **dict.fromkeys(single_violation_checks, 1)}


def test_candidate_source_precision(spark, shop):
    assert rows(evaluation.candidate_source_precision(spark, shop)) == [
        ("bought_together", 3, 2, 1, 0, 2 / 3, 2 / 6),
        ("business", 12, 4, 3, 1, 4 / 12, 4 / 6),
        ("collaborative", 7, 2, 2, 0, 2 / 7, 2 / 6),
        ("content", 6, 1, 1, 0, 1 / 6, 1 / 6),
        ("popular", 10, 3, 2, 0, 3 / 10, 3 / 6),
        ("reorder", 2, 1, 0, 0, 1 / 2, 1 / 6),
    ]


def test_candidate_budget_recall(spark, shop):
    """A budget of 3 selects one collaborative item and the two most popular: C A B, and B A."""
    actual = evaluation.candidate_budget_recall(spark, shop, totals=(3, 50))
    assert rows(actual) == [(3, 5, 2, 2, 6, 2 / 6), (50, 12, 4, 2, 6, 4 / 6)]


def test_cold_start_period_comparison(spark, shop):
    actual = rows(evaluation.cold_list_period_comparison(spark, shop))
    assert actual == [("hist", 2, 0, 0), ("recent", 2, 2, 0.1), ("val", 2, 1, 0.05)]


def test_monthly_repurchase(spark, shop):
    assert rows(evaluation.monthly_repurchase_report(spark, shop)) == [
        (date(2024, 11, 1), 3, 3, 0, 4, 0, 0),
        (date(2024, 12, 1), 5, 4, 0, 10, 1, 0.1),
    ]


def test_monthly_link_backtest(spark, tmp_path):
    january_rows = [(4, "B", "2025-01-02"), (1, "C", "2025-01-03")]
    data_dir = write_shop(
        tmp_path, purchases=[make_purchase(*row) for row in PURCHASES + january_rows]
    )
    assert rows(evaluation.monthly_link_backtest(spark, data_dir)) == [
        (date(2024, 11, 1), 0, 1, 0, 0, 0),
        (date(2024, 12, 1), 2, 2, 1, 1, 0.05),
    ]


def test_link_setting_sweep(spark, shop):
    """With a minimum support of 1, A's second link is C, which wins the tie-break over D."""
    actual = evaluation.link_setting_sweep(
        spark, shop, min_supports=(1, 3, 5), link_counts=(2, 3)
    )
    assert rows(actual) == [
        (1, 2, 8, 3, 1, 1 / 3),
        (1, 3, 10, 5, 2, 2 / 5),
        *((3, count, 2, 1, 1, 1) for count in (2, 3)),
        *((5, count, 0, 0, 0, None) for count in (2, 3)),
    ]


def test_recommendation_coverage(spark, shop):
    assert rows(evaluation.recommendation_coverage(spark, shop)) == [
        (None, 1, 0, 0, 0, 0, 0, 0),
        ("c1", 3, 1, 3, 5, 1 / 3, 3 / 7, 5 / 9),
        ("c2", 2, 2, 4, 4, 1, 4 / 7, 4 / 9),
    ]


def test_recommender_head_to_head(spark, shop):
    assert rows(evaluation.recommender_head_to_head(spark, shop)) == [
        *(
            (name, new_only, 2, 3, 0, 0.15)
            for name in ("link_boosted", "popular_pool")
            for new_only in (False, True)
        ),
        ("selector", False, 2, 4, 1, 0.2),
        ("selector", True, 2, 3, 1, 0.15),
    ]


def test_missed_purchase_causes(spark, shop):
    assert rows(evaluation.missed_purchase_causes(spark, shop, k=3)) == [
        (1, "A", "hit", "reorder", 1),
        (1, "D", "outranked", "collaborative", 4),
        (1, "F", "outranked", "business", 6),
        (4, "B", "hit", "collaborative", 3),
        (4, "Q", "unsold_item", None, None),
        (4, "Z", "not_proposed", None, None),
        (5, "A", "cold_customer", None, None),
        (5, "E", "cold_customer", None, None),
    ]


def test_feature_drift(spark, shop):
    """With no earlier purchases, November's four positive examples have all-zero features."""
    assert rows(evaluation.feature_drift_report(spark, shop)) == [
        ("age_cnt", 4, 12, 0, 1.5, 1, 0, 1),
        ("brand_cnt", 4, 12, 0, 0.5, 1, 0.5, 0.5),
        ("cat_cnt", 4, 12, 0, 8 / 12, 1, 4 / 12, approx(8 / 12)),
    ]


def test_staged_jobs_read_upstream_outputs_from_storage(spark, shop, tmp_path):
    assert rows(staged.staged_selector_run(spark, shop, tmp_path / "out")) == [
        (1, "warm", "A B C D E F", False, 2, 2, 0.2),
        (4, "warm", "A D B C E F", False, 3, 1, 0.1),
        (5, "pure_cold", "A B C D Z", False, 2, 1, 0.1),
        (7, "pure_cold", "A B C D Z", True, 0, 0, 0),
    ]
    data_dir = write_shop(
        tmp_path / "in", ground_truth=[{"customer_id": 4}], prior_ranker=[STUMP]
    )
    (tmp_path / "in" / "purchases.parquet").unlink()
    actual = selector_recommendations(
        spark.newSession(), data_dir, lookups_dir=f"{tmp_path}/out/lookups"
    )
    assert collect_lists_as_strings(actual) == {4: "ADBCEF"}
