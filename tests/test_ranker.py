"""Tests for training, saving and scoring the gradient-boosted tree ranker."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from basketwise.functions.boosting import fit_boosted_trees
from basketwise.functions.scoring import Forest
from basketwise.operators.ranker import Ranker, feature_importance, fit_ranker
from basketwise.plans import serving, serving_sql, training, training_sql
from basketwise.plans.shop import Shop
from basketwise.settings import FEATURES, Boosting
from basketwise.sources.versions import read_published
from tests.compare import assert_same_table, rows, run_sql
from tests.shops import (
    arrow_table,
    generate_edge_case_tables,
    make_purchase,
    random_tree,
    write_shop,
)

EXAMPLE_SCHEMA = "brand_cnt double, age_cnt double, cat_cnt double, label int"


def compute_expected_probability(trees, features):
    margin = 0.0
    for tree in trees:
        node = 0
        while feature := tree["split_feature"][node]:
            side = (
                "left" if features[feature - 1] < tree["split_value"][node] else "right"
            )
            node = tree[f"{side}_child"][node]
        margin += tree["leaf_value"][node]
    return 1 / (1 + math.exp(-margin))


def depth(tree, node=0):
    if tree["split_feature"][node] == 0:
        return 0
    return 1 + max(
        depth(tree, tree[side][node]) for side in ("left_child", "right_child")
    )


def log_loss(examples, probability):
    return -np.log(np.where(examples.label == 1, probability, 1 - probability)).mean()


def compute_min_log_loss(examples):
    return log_loss(examples, examples.groupby(list(FEATURES)).label.transform("mean"))


def compute_midpoint_log_loss(examples):
    return (
        log_loss(examples, examples.label.mean()) + compute_min_log_loss(examples)
    ) / 2


@pytest.mark.parametrize("max_cells", [0, 10_000], ids=["walk", "grid"])
def test_forest_matches_reference_tree_traversal(max_cells):
    rng = random.Random(6)
    trees = [random_tree(rng, tree_id, depth=6) for tree_id in range(30)]
    feature_rows = list(product([-1, 0, 1, 1.5, 2, 4, 40, 1e12], repeat=3))
    forest = Forest(arrow_table("prior_ranker", trees), 3, max_cells)
    expected = [
        compute_expected_probability(trees, features) for features in feature_rows
    ]
    assert forest.probabilities(np.array(feature_rows).T) == pytest.approx(
        expected, rel=1e-12
    )


def test_forest_builds_separate_grids_for_two_feature_trees(known_shares):
    trees = list(fit_boosted_trees(*known_shares[0], Boosting(trees=20)))
    forest = Forest(pa.Table.from_pylist(trees), 3, max_cells=16)
    feature_rows = known_shares[0][0]
    assert len(forest.grids) > 1
    expected = [
        compute_expected_probability(trees, features) for features in feature_rows
    ]
    assert forest.probabilities(feature_rows.T) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(("bought", "passed_over"), [(33, 38), (40_000, 40_001)])
def test_ranker_separates_close_counts_at_any_magnitude(spark, bought, passed_over):
    records = [(*[float(bought)] * 3, 1), (*[float(passed_over)] * 3, 0)] * 200
    examples = spark.createDataFrame(records, EXAMPLE_SCHEMA)
    scored = examples.withColumn(
        "chance", Ranker(fit_ranker(examples)).probability()
    ).toPandas()
    assert log_loss(scored, scored.chance) <= compute_midpoint_log_loss(scored)


def test_max_examples_downsamples_uniformly_and_logs_sample_size(spark, caplog):
    records = [
        (0.0, 0.0, 0.0, 1, 10**11),
        (0.0, 0.0, 0.0, 0, 3 * 10**11),
        (1.0, 1.0, 1.0, 1, 10**11),
    ]
    examples = spark.createDataFrame(records, f"{EXAMPLE_SCHEMA}, weight bigint")
    forest = Forest(fit_ranker(examples, Boosting(max_examples=50_000)).toArrow(), 3)
    assert forest.probabilities(np.array([[0, 1]] * 3)) == pytest.approx(
        [0.25, 1], abs=0.01
    )
    assert "sample of 50000 of the 500000000000 examples" in caplog.text


def test_single_stump_matches_closed_form_leaf_values_and_gain():
    cells = np.array([[0.0, 1, 1], [3.0, 1, 1]])
    positives = np.array([2, 18])
    negatives = np.array([18, 2])
    params = Boosting(
        trees=1, learning_rate=0.5, row_sampling=1.0, feature_sampling=1.0
    )
    (tree,) = fit_boosted_trees(cells, positives, negatives, params)
    assert list(tree["split_feature"]) == [1, 0, 0] and 0 < tree["split_value"][0] <= 3
    assert tree["leaf_value"] == pytest.approx([0, -0.5 * 8 / 6, 0.5 * 8 / 6])
    assert tree["split_gain"][0] == pytest.approx(2 * 8**2 / 6)


@pytest.fixture
def known_shares():
    """Return a histogram with a billion examples per cell and each cell's true P(label = 1)."""
    cells = np.array(list(product(range(4), repeat=3)), dtype=float)
    probabilities = 1 / (1 + np.exp((cells[:, 0] > 1) * cells[:, 1] - cells[:, 2]))
    positives = np.rint(probabilities * 1e9).astype(int)
    return (cells, positives, 10**9 - positives), probabilities


def test_boosting_recovers_true_probabilities(known_shares):
    histogram, expected = known_shares
    forest = Forest(
        pa.Table.from_pylist(list(fit_boosted_trees(*histogram, Boosting()))), 3
    )
    assert forest.probabilities(histogram[0].T) == pytest.approx(expected, abs=0.005)


def test_trees_respect_max_depth_and_feature_sampling(known_shares):
    trees = list(fit_boosted_trees(*known_shares[0], Boosting(max_depth=3)))
    assert len(trees) == 500 and max(map(depth, trees)) == 3
    assert max(len(set(tree["split_feature"]) - {0}) for tree in trees) == 2


def test_histogram_boosting_matches_row_level_boosting():
    rng = np.random.default_rng(11)
    examples = rng.integers(0, 5, (900, 3)).astype(float)
    labels = rng.random(900) < 0.1 + 0.05 * examples[:, 0] * examples[:, 2]

    def fit_predict_tree(node_mask, gradient, hessian, remaining_depth):
        def score_node(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        splits = [
            (node_mask & (x < t), node_mask & (x >= t))
            for x in examples.T
            for t in range(5)
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= 1
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if remaining_depth and sum(map(score_node, best_split)) > score_node(node_mask):
            return sum(
                fit_predict_tree(child, gradient, hessian, remaining_depth - 1)
                for child in best_split
            )
        return node_mask * -gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)

    margin = np.full(900, np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5)))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-margin))
        margin += 0.05 * fit_predict_tree(
            np.full(900, True), probs - labels, probs * (1 - probs), 4
        )

    cells, cell_ids = np.unique(examples, axis=0, return_inverse=True)
    counts = [
        np.bincount(cell_ids[mask], minlength=len(cells)) for mask in (labels, ~labels)
    ]
    params = Boosting(trees=20, max_depth=4, row_sampling=1.0, feature_sampling=1.0)
    forest = Forest(
        pa.Table.from_pylist(list(fit_boosted_trees(cells, *counts, params))), 3
    )
    assert forest.probabilities(examples.T) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_model_ignores_partitioning_and_constant_features(spark):
    rng = random.Random(7)
    counts = [float(rng.choice([0, 1, 2, 31, 32, 50, 10**9])) for _ in range(600)]
    examples = spark.createDataFrame(
        [
            (count, 4.0, None, int(rng.random() < (0.9 if count > 31 else 0.1)))
            for count in counts
        ],
        EXAMPLE_SCHEMA,
    )
    model = fit_ranker(examples, Boosting(trees=30))
    assert rows(model) == rows(fit_ranker(examples.repartition(3), Boosting(trees=30)))
    importance = rows(feature_importance(model))
    assert importance == [("age_cnt", 0, 2), ("brand_cnt", 1, 1), ("cat_cnt", 0, 3)]


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_saved_ranker_achieves_half_of_max_log_loss_reduction(
    request, spark, tmp_path, shop
):
    data_dir = request.getfixturevalue(shop)
    scored = training.ranker_training(spark, data_dir, tmp_path).toArrow()
    assert_same_table(
        scored.drop("probability"), run_sql(training_sql.TRAINING_SET, data_dir)
    )
    examples = scored.to_pandas()
    assert log_loss(examples, examples.probability) <= compute_midpoint_log_loss(
        examples
    )

    saved_trees = read_published(spark, f"{tmp_path}/model").toArrow().to_pylist()
    assert len(saved_trees) == 500 and max(map(depth, saved_trees)) <= 8
    for features, probabilities in (
        examples.groupby(list(FEATURES)).probability.unique().items()
    ):
        assert list(probabilities) == [
            pytest.approx(compute_expected_probability(saved_trees, features))
        ]


def test_ranker_beats_base_rate_on_holdout(spark, small_shop, caplog):
    caplog.set_level("INFO", "basketwise")
    scored = training.ranker_holdout_validation(spark, small_shop).toArrow()
    assert_same_table(
        scored.drop("probability"), run_sql(training_sql.HOLDOUT_SET, small_shop)
    )
    holdout = scored.to_pandas()
    base_rate = run_sql(training_sql.TRAINING_SET, small_shop).to_pandas().label.mean()
    assert log_loss(holdout, holdout.probability) < log_loss(holdout, base_rate)
    assert "log_loss=" in caplog.text


def test_purchases_after_cutoff_do_not_leak_into_model(spark, awkward_shop, tmp_path):
    tables = generate_edge_case_tables()
    tables["purchases"] += [
        make_purchase(n, "0003", "2024-11-30 23:59:59.000001") for n in range(40)
    ]
    importances = [
        rows(
            training.ranker_feature_importance(
                spark, data_dir, boosting=Boosting(trees=20)
            )
        )
        for data_dir in (awkward_shop, write_shop(tmp_path, **tables))
    ]
    assert importances[0] == importances[1]
    assert sum(share for _, share, _ in importances[0]) == pytest.approx(1)


def test_parameter_search_saves_model_with_lowest_holdout_loss(
    spark, small_shop, tmp_path
):
    report = (
        training.ranker_parameter_search(spark, small_shop, tmp_path)
        .toArrow()
        .to_pandas()
    )
    train = run_sql(training_sql.TRAINING_SET, small_shop).to_pandas()
    holdout = run_sql(training_sql.HOLDOUT_SET, small_shop).to_pandas()
    param_grid = sorted(zip(report.max_depth, report.learning_rate))
    assert param_grid == list(product([8, 10], [0.03, 0.05]))
    assert set(zip(report.train_rows, report.holdout_rows)) == {
        (len(train), len(holdout))
    }
    assert report.train_log_loss.between(
        compute_min_log_loss(train), compute_midpoint_log_loss(train)
    ).all()

    saved_model = Forest(read_published(spark, f"{tmp_path}/model").toArrow(), 3)
    loss = log_loss(
        holdout, saved_model.probabilities([holdout[name] for name in FEATURES])
    )
    assert list(report[report.chosen].holdout_log_loss) == [pytest.approx(loss)]
    assert report.holdout_log_loss.min() == pytest.approx(loss)


def test_feature_importance_is_zero_for_empty_training_set(spark, empty_shop):
    importance = training.ranker_feature_importance(spark, empty_shop)
    assert rows(importance) == [
        ("age_cnt", 0, 1),
        ("brand_cnt", 0, 2),
        ("cat_cnt", 0, 3),
    ]


def test_sparse_features_log_warning(spark, tmp_path, caplog):
    data_dir = write_shop(
        tmp_path, purchases=[make_purchase(n, "A", "2024-11-05") for n in range(5)]
    )
    assert training.feature_density_report(spark, data_dir).first().too_sparse
    assert "100.0% of the training examples" in caplog.text


@pytest.mark.parametrize(
    ("recommender", "sql"),
    [
        (serving.link_boosted_lists, serving_sql.LINK_BOOSTED_RECOMMENDATIONS),
        (serving.popular_pool_lists, serving_sql.POPULAR_POOL_RECOMMENDATIONS),
        (serving.selector_lists, serving_sql.SELECTOR_RECOMMENDATIONS),
    ],
    ids=["link_boosted", "popular_pool", "selector"],
)
def test_recommendations_match_when_catalog_is_too_large_to_broadcast(
    session_with, awkward_shop, recommender, sql
):
    shop = Shop(
        session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}), awkward_shop
    )
    shop.ranker = Ranker(shop.table("prior_ranker"), max_shared_items=10)
    assert_same_table(recommender(shop).toArrow(), run_sql(sql, awkward_shop))
