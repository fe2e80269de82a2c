"""Tests that selector optimizations do not depend on the physical layout of its tables."""

from basketwise.operators.catalog import rank_items_by_popularity, explode_ranked_items
from basketwise.operators.history import customer_items
from basketwise.operators.strategies import generate_content_candidates
from basketwise.periods import CUTOFFS
from basketwise.plans import candidates, candidates_sql, serving, serving_sql
from basketwise.plans.shop import Shop
from basketwise.settings import CandidateBudget
from basketwise.sources import warm_lists
from basketwise.sources.versions import current_path, read_published
from tests.compare import assert_same_table, lists, rows, run_sql


def test_content_candidates_are_exact_with_small_buckets(spark, awkward_shop):
    shop = Shop(spark, awkward_shop)
    history = customer_items(shop.purchases, CUTOFFS.since_hist)
    items = rank_items_by_popularity(history, shop.catalog)
    content_candidates = generate_content_candidates(history, items, places_per_shelf=7)
    actual = explode_ranked_items(
        content_candidates, items, "item_id", "popularity_score"
    )
    assert_same_table(
        actual.toArrow(), run_sql(candidates_sql.CONTENT_CANDIDATES, awkward_shop)
    )


def test_recommendations_match_with_many_partitions_and_small_arrow_batches(
    session_with, awkward_shop, tmp_path
):
    spark = session_with(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    actual = serving.selector_recommendations(spark, awkward_shop, tmp_path)
    assert_same_table(
        actual.toArrow(), run_sql(serving_sql.SELECTOR_RECOMMENDATIONS, awkward_shop)
    )
    files = warm_lists.read_list_files(
        spark, current_path(spark, f"{tmp_path}/selector_lists")
    )
    assert dict(rows(warm_lists.parse_lists(files))) == lists(actual)


def test_smaller_candidate_budget_is_allocated_proportionally(spark, awkward_shop):
    actual = candidates.unified_candidates(
        spark, awkward_shop, budget=CandidateBudget(50)
    )
    sql = f"SELECT * FROM ({candidates_sql.CANDIDATES_BY_BUDGET}) WHERE budget = 50"
    assert_same_table(actual.toArrow(), run_sql(sql, awkward_shop).drop("budget"))


def test_rebuilding_lookups_replaces_previous_version(
    spark, awkward_shop, empty_shop, tmp_path
):
    candidates.selector_lookup_build(spark, awkward_shop, tmp_path)
    assert read_published(spark, f"{tmp_path}/lookups", "business").count() == 20
    candidates.selector_lookup_build(spark, empty_shop, tmp_path)
    assert read_published(spark, f"{tmp_path}/lookups", "business").count() == 0


def test_recommendations_match_with_stored_lookups(spark, awkward_shop, tmp_path):
    candidates.selector_lookup_build(spark, awkward_shop, tmp_path)
    actual = serving.selector_recommendations(
        spark, awkward_shop, lookups_dir=f"{tmp_path}/lookups"
    )
    assert_same_table(
        actual.toArrow(), run_sql(serving_sql.SELECTOR_RECOMMENDATIONS, awkward_shop)
    )
