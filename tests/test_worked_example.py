"""Tests against hand-computed results for a dataset of five items and fifteen purchases."""

from datetime import datetime

import pytest

from basketwise.operators import evaluation
from basketwise.operators.history import customer_items
from basketwise.periods import ALL_TIME, CUTOFFS
from basketwise.plans import candidates, customers, items, links, loading, training
from basketwise.sources.tables import read_table
from basketwise.sources.versions import read_published
from basketwise.sources.warm_lists import list_rows
from tests.compare import lists, rows
from tests.shops import make_purchase, write_shop

ITEM_COLUMNS = (
    "item_id",
    "brand",
    "category",
    "age_group",
    "price",
    "gp",
    "created_date",
)
ITEMS = [
    ("A", "b1", "c1", "a1", 10, 5, datetime(2024, 1, 1)),
    ("B", "b1", "c2", "a1", 12, 9, datetime(2024, 1, 1)),
    ("C", "b2", "c1", "a2", 20, None, datetime(2024, 1, 1)),
    ("D", "b2", "c2", "a2", 11, 9, datetime(2024, 1, 1)),
    ("E", "b3", "c3", "a1", 100, 1, datetime(2024, 12, 20)),
]
PURCHASES = [
    (1, "A", "2024-10-01"),
    (1, "B", "2024-10-02", 2, 0.1),
    (1, "A", "2024-10-03"),
    (2, "A", "2024-10-01"),
    (2, "B", "2024-10-05"),
    (3, "A", "2024-10-02", 3),
    (3, "B", "2024-10-31 23:59:59"),
    (3, "C", "2024-11-01", 1, 0.2),
    (1, "C", "2024-11-15"),
    (4, "C", "2024-11-30 23:59:59"),
    (4, "C", "2024-12-01"),
    (2, "D", "2024-12-05"),
    (5, "D", None),
    (6, "Z", "2024-10-10"),
    (8, "D", "2024-10-20"),
]
GROUND_TRUTH = {1: ["A", "D"], 2: ["E"], 4: ["C"], 7: ["A"]}
PREDICTIONS = {1: ["D", "E"], 2: ["A", "C"], 4: ["C", "A"], 7: ["A", "B"]}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("example"),
        item_catalog=[dict(zip(ITEM_COLUMNS, item)) for item in ITEMS],
        purchases=[make_purchase(*row) for row in PURCHASES],
        ground_truth=[
            {"customer_id": customer, "item_ids": item_ids}
            for customer, item_ids in GROUND_TRUTH.items()
        ],
    )


@pytest.fixture
def targets(spark, shop):
    history = customer_items(read_table(spark, shop, "purchases"), ALL_TIME)
    return evaluation.enrich_targets(read_table(spark, shop, "ground_truth"), history)


@pytest.fixture
def predictions(spark):
    return spark.createDataFrame(
        PREDICTIONS.items(), "customer_id bigint, items array<string>"
    )


def test_split_sizes(spark, shop):
    assert rows(loading.split_overlap_report(spark, shop)) == [(9, 3, 2, 1, 5, 3, 2)]


def test_copurchase_pairs_and_item_links(spark, shop):
    pairs = rows(links.copurchase_pairs(spark, shop, ALL_TIME, min_support=1))
    assert pairs == [
        ("A", "B", 3),
        ("A", "C", 2),
        ("A", "D", 1),
        ("B", "C", 2),
        ("B", "D", 1),
    ]
    assert rows(links.item_links(spark, shop, ALL_TIME)) == [
        ("A", 1, "B", 3),
        ("B", 1, "A", 3),
    ]


def test_transitions(spark, shop):
    counts = {
        a + b: n for a, b, n in rows(links.next_item_transitions(spark, shop, ALL_TIME))
    }
    assert counts == {"AB": 3, "AC": 1, "BA": 1, "BC": 1, "BD": 1, "CC": 1}


def test_popularity(spark, shop):
    assert rows(items.item_popularity(spark, shop, ALL_TIME)) == [
        ("A", "c1", 4, 6, 3, pytest.approx(12**0.5)),
        ("B", "c2", 3, 4, 3, 3),
        ("C", "c1", 4, 4, 3, pytest.approx(12**0.5)),
        ("D", "c2", 2, 2, 2, 2),
    ]
    category_candidates = items.popular_candidates(
        spark, shop, ALL_TIME, limit=1, category="c2"
    )
    assert rows(category_candidates, "rank", "item_id") == [(3, "B")]


def test_similar_items(spark, shop):
    similar = lists(
        items.similar_items(spark, shop, ALL_TIME), "item_id", "similar_item_id"
    )
    assert similar == {
        "A": ["C", "B"],
        "B": ["A", "D"],
        "C": ["A", "D"],
        "D": ["C", "B"],
    }


def test_business_rule_lists_respect_as_of_time(spark, shop):
    assert lists(items.business_rule_lists(spark, shop), "rule_name") == {
        "promoted": ["C"],
        "new_arrival": ["E"],
        "high_margin": ["B", "D", "A", "E", "C"],
    }
    later_lists = items.business_rule_lists(spark, shop, as_of=datetime(2025, 1, 19))
    assert "new_arrival" not in lists(later_lists, "rule_name")


def test_profiles_are_also_stored_as_maps(spark, shop, tmp_path):
    customers.customer_profiles(spark, shop, tmp_path, CUTOFFS.hist)
    stored = read_published(spark, f"{tmp_path}/profile_maps").filter("customer_id = 1")
    assert rows(stored) == [(1, {"b1": 3}, {"a1": 3}, {"c1": 2, "c2": 1})]


def test_training_set(spark, shop, tmp_path, caplog):
    caplog.set_level("INFO", "basketwise")
    training.training_set(spark, shop, tmp_path)
    assert rows(read_published(spark, f"{tmp_path}/training_set")) == [
        (1, "C", 0, 0, 2, 1),
        (1, "D", 0, 0, 1, 0),
        (2, "D", 0, 0, 1, 0),
        (3, "C", 0, 0, 1, 1),
        (3, "D", 0, 0, 1, 0),
        (4, "C", 0, 0, 0, 1),
        (8, "B", 0, 0, 1, 0),
    ]
    assert "7 examples" in caplog.text


def test_price_bands(spark, shop):
    bands = customers.customer_price_bands(spark, shop, ALL_TIME)
    assert rows(bands, "customer_id", "mean_price", "spread") == [
        (1, 13, pytest.approx(4.760952)),
        (2, 11, 1),
        (3, 14, pytest.approx(5.291503)),
        (4, 20, 0),
        (8, 11, pytest.approx(3.3)),
    ]


def test_reorder_falls_back_to_latest_items(spark, shop):
    actual = lists(candidates.reorder_candidates(spark, shop, ALL_TIME))
    assert actual == {
        1: ["A"],
        2: list("DBA"),
        3: list("CBA"),
        4: ["C"],
        6: ["Z"],
        8: ["D"],
    }


def test_precision_by_segment(targets, predictions):
    segmented = evaluation.with_segment(
        targets, predictions.filter("customer_id in (2, 4)")
    )
    assert rows(
        evaluation.precision_by_segment(segmented, list_rows(predictions), k=2)
    ) == [
        ("new_only", "all", 3, 2, 0, pytest.approx(1 / 3)),
        ("new_only", "pure_cold", 1, 1, 0, 0.5),
        ("new_only", "semi_cold", 1, 1, 0, 0.5),
        ("new_only", "warm", 1, 0, 0, 0.0),
        ("with_repurchase", "all", 4, 3, 1, 0.375),
        ("with_repurchase", "pure_cold", 1, 1, 0, 0.5),
        ("with_repurchase", "semi_cold", 1, 1, 0, 0.5),
        ("with_repurchase", "warm", 2, 1, 1, 0.25),
    ]


def test_list_precision(targets, predictions):
    joined = evaluation.join_recommendation_lists(targets, predictions)
    assert rows(joined.filter("not evaluated"), "customer_id") == [(7,)]
    assert rows(evaluation.list_precision(joined, k=2)) == [
        (False, 3, 1, 0, 2, pytest.approx(1 / 3)),
        (True, 3, 1, 1, 1, pytest.approx(1 / 6)),
    ]
