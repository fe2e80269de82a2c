"""Validate the approximate and model-based jobs against exact results."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketwise.operators import estimates, factors
from basketwise.operators.lookalikes import similar_customers
from basketwise.plans import candidates, training_sql
from basketwise.plans import estimates as jobs
from basketwise.plans.shop_sql import AFTER_HIST, DATED, TRUTH_PAIRS, bought, pairs
from basketwise.sources.versions import read_published
from tests.compare import assert_same_table, lists, rows, run_sql
from tests.shops import history_of


def item_sets(subquery, data_dir):
    items_by_customer = defaultdict(set)
    for row in run_sql(f"FROM {subquery}", data_dir).to_pylist():
        items_by_customer[row["customer_id"]].add(row["item_id"])
    return items_by_customer


@pytest.fixture
def crowd(spark):
    """Purchases exceeding sketch capacity: customers 0-199,999 in June, 150,000-349,999 in July."""
    return spark.range(400_000).selectExpr(
        "if(id < 200000, id, id - 50000) AS customer_id",
        "'A' AS item_id",
        "make_timestamp_ntz(2024, if(id < 200000, 6, 7), 1, 0, 0, 0) AS created_date",
    )


def test_sketches_are_within_tolerance_at_high_cardinality(spark, crowd):
    catalog_df = spark.createDataFrame([("A",)], "item_id string")
    item = estimates.estimate_popularity(crowd, catalog_df).first()
    assert (item.purchase_count, item.unique_buyers) == (
        400_000,
        pytest.approx(350_000, rel=0.03),
    )
    overlap = estimates.estimate_month_overlap(crowd).first()
    assert overlap[2:] == pytest.approx((200_000, 200_000, 50_000), rel=0.05)


def test_sketches_are_exact_at_low_cardinality(spark, awkward_shop):
    popularity_sql = f"""
    SELECT item_id, count(*) AS purchase_count, count(DISTINCT customer_id) AS unique_buyers,
           sqrt(purchase_count * unique_buyers) AS popularity_score
    FROM {bought(DATED)} SEMI JOIN item_catalog USING (item_id) GROUP BY item_id
    """
    overlap_sql = f"""
    WITH months AS (
        SELECT date_trunc('month', created_date)::DATE AS start, list(DISTINCT customer_id) AS ids
        FROM purchases WHERE customer_id IS NOT NULL AND {DATED} GROUP BY ALL
    )
    SELECT a.start AS month_a, b.start AS month_b, len(a.ids) AS customers_a,
           len(b.ids) AS customers_b, len(list_intersect(a.ids, b.ids)) AS shared_customers
    FROM months a JOIN months b ON a.start < b.start
    """
    sql_by_job = {
        jobs.approx_item_popularity: popularity_sql,
        jobs.approx_monthly_customer_overlap: overlap_sql,
    }
    for job, sql in sql_by_job.items():
        assert_same_table(
            job(spark, awkward_shop).toArrow(), run_sql(sql, awkward_shop)
        )


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_approx_frequent_pairs_match_exact_pairs(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    sql = f"""
    WITH history AS {pairs(DATED)}
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
    FROM history a JOIN history b ON a.customer_id = b.customer_id AND a.item_id < b.item_id
    GROUP BY ALL
    HAVING count(*) >= (SELECT greatest(3, count(DISTINCT customer_id) / 200) FROM history)
    """
    assert_same_table(
        jobs.approx_frequent_pairs(spark, data_dir).toArrow(), run_sql(sql, data_dir)
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, medium_shop):
    training_set = run_sql(training_sql.TRAINING_SET, medium_shop)
    quantiles = rows(jobs.approx_feature_quantiles(spark, medium_shop))
    assert len(quantiles) == 3 * 99
    for feature, pct, quantile in quantiles:
        values = training_set[feature].to_numpy()
        assert quantile in values
        assert (
            (values < quantile).mean() - 0.001
            <= pct / 100
            <= (values <= quantile).mean() + 0.001
        )


def check_lookalikes(actual, baskets):
    eligible = {
        customer: items for customer, items in baskets.items() if len(items) >= 5
    }

    def jaccard(a, b):
        return len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])

    exact_similarity_sum = sum(
        sum(
            s
            for s in sorted(jaccard(a, b) for b in eligible if b != a)[-5:]
            if s >= 0.2
        )
        for a in eligible
    )
    neighbours = defaultdict(list)
    for customer, neighbour, similarity in actual:
        assert customer != neighbour and 0.2 <= similarity == jaccard(
            customer, neighbour
        )
        neighbours[customer].append(neighbour)
    assert all(len(set(ids)) == len(ids) <= 5 for ids in neighbours.values())
    assert (
        sum(similarity for *_, similarity in actual) >= 0.95 * exact_similarity_sum > 0
    )


def test_similar_customers_approximate_exact_neighbours(spark, medium_shop):
    actual = rows(jobs.approx_similar_customers(spark, medium_shop))
    check_lookalikes(actual, item_sets(pairs(AFTER_HIST), medium_shop))


@pytest.mark.parametrize("crowd", [20, 2048])
def test_similar_customers_with_duplicate_and_large_baskets(spark, crowd):
    rng = random.Random(8)
    items = [str(number) for number in range(3000)]
    baskets = {n: set(items[:6]) for n in range(150)}
    for n in range(150, 440):
        baskets[n] = {*items[:2], *rng.sample(items[:40], rng.randint(1, 9))}
    baskets |= {n: set(rng.sample(items, 1500)) for n in range(440, 446)}
    actual = rows(similar_customers(history_of(spark, baskets), crowd=crowd))
    check_lookalikes(actual, baskets)
    assert {customer for customer, *_ in actual} >= {*range(150), *range(440, 446)}


@pytest.mark.parametrize(("customers", "crowd"), [(20_000, 2048), (4000, 100)])
def test_similar_customers_maintain_recall_on_many_random_baskets(
    spark, customers, crowd
):
    rng = random.Random(1)
    baskets = np.array([rng.sample(range(400), 20) for _ in range(customers)])
    customer_ids = np.arange(customers).repeat(20)
    history = pa.table(
        {"customer_id": customer_ids, "item_id": baskets.ravel().astype(str)}
    )
    actual = rows(
        similar_customers(spark.createDataFrame(history), crowd=crowd), "similarity"
    )
    item_customer_matrix = np.zeros((400, customers), np.uint8)
    item_customer_matrix[baskets.ravel(), customer_ids] = 1
    overlaps = (
        item_customer_matrix[basket].sum(axis=0, dtype=np.uint8) for basket in baskets
    )
    top_overlaps = np.concatenate(
        [np.sort(counts[counts >= 7])[-6:-1] for counts in overlaps]
    )
    assert (
        sum(score for (score,) in actual)
        >= 0.95 * (top_overlaps / (40 - top_overlaps)).sum()
        > 0
    )


def test_popular_items_do_not_inflate_shuffle_size(spark, shuffled_bytes):
    rng = random.Random(2)
    baskets = {n: set(map(str, rng.sample(range(40), 14))) for n in range(1000)}
    actual = []
    history_df = history_of(spark, baskets)
    num_bytes = shuffled_bytes(
        lambda: actual.extend(rows(similar_customers(history_df, crowd=50)))
    )
    check_lookalikes(actual, baskets)
    assert 0 < num_bytes < 15_000 * len(baskets)


def test_popular_item_is_salted_and_fitted_on_all_ratings(spark):
    history_df = history_of(
        spark, {n: ["hot", f"a{n % 20}", f"b{n % 30}"] for n in range(600)}
    )
    ratings_df, salted_items_df = factors.salt_popular_items(
        history_df, buyers_per_part=50
    )
    assert rows(salted_items_df) == [("hot", 12)]
    assert (
        max(count for *_, count in rows(ratings_df.groupBy("item_id", "part").count()))
        < 100
    )

    model = factors.fit_als_factors(
        history_df, rank=4, iterations=2, buyers_per_part=50
    )
    user_factors = np.array([v for _, v in rows(model.customers)])
    item_factors = rows(model.items)
    expected = np.linalg.solve(
        5 * user_factors.T @ user_factors + 0.1 * 600 * np.eye(4),
        5 * user_factors.sum(axis=0),
    )
    assert len(item_factors) == 51 and dict(item_factors)["hot"] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("items_per_block", [7, 1000])
def test_blocked_matrix_product_matches_full_product(spark, items_per_block):
    rng = np.random.default_rng(9)
    user_factors = {n: rng.integers(-2, 3, 3) * (n > 0) for n in range(20)}
    item_factors = {f"{n:02d}": rng.integers(-2, 3, 3) for n in range(30)}
    baskets = {n: list(item_factors)[: (n * 3) % 31] for n in user_factors}

    def create_factors_df(vectors, key_ddl):
        records = [(key, [float(x) for x in vector]) for key, vector in vectors.items()]
        return spark.createDataFrame(records, f"{key_ddl}, vector array<float>")

    model = factors.LatentFactors(
        create_factors_df(user_factors, "customer_id bigint"),
        create_factors_df(item_factors, "item_id string"),
    )
    actual_df = factors.recommend_unpurchased_items(
        model, history_of(spark, baskets), 5, items_per_block
    )
    expected = {
        n: sorted(
            set(item_factors) - set(baskets[n]),
            key=lambda i: (-user_vector @ item_factors[i], i),
        )[:5]
        for n, user_vector in user_factors.items()
    }
    assert lists(actual_df) == {n: items for n, items in expected.items() if items}


def test_latent_factors_beat_random_baseline_on_holdout(
    spark, medium_shop, tmp_path, caplog
):
    caplog.set_level("INFO", "basketwise")
    recommended = lists(
        candidates.latent_factor_candidates(spark, medium_shop, tmp_path)
    )
    history = item_sets(pairs(AFTER_HIST), medium_shop)
    truth = item_sets(TRUTH_PAIRS, medium_shop)
    sold_items = set().union(*history.values())
    unpurchased = {customer: sold_items - items for customer, items in history.items()}
    assert all(len(set(recommended[c]) & unpurchased[c]) == 50 for c in history)
    hits = sum(len(truth[c] & set(recommended[c])) for c in history)
    baseline_hits = sum(
        50 * len(truth[c] & unpurchased[c]) / len(unpurchased[c]) for c in history
    )
    assert hits >= 5 * baseline_hits
    assert f"hits={hits}" in caplog.text
    assert read_published(spark, f"{tmp_path}/vectors", "items").count() == len(
        sold_items
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_item_popularity,
        jobs.approx_monthly_customer_overlap,
        jobs.approx_frequent_pairs,
        jobs.approx_feature_quantiles,
        jobs.approx_similar_customers,
        candidates.latent_factor_candidates,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert rows(job(spark, empty_shop)) == []
