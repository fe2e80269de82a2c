"""Compare every job that has an exact result with its reference SQL on typical, edge-case and
empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketwise.plans import (
    candidates,
    candidates_sql,
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    imports,
    imports_sql,
    items,
    items_sql,
    links,
    links_sql,
    loading,
    loading_sql,
    serving,
    serving_sql,
    training,
    training_sql,
)
from tests.compare import assert_same_table, run_sql

SQL_BY_JOB = {
    loading.load_chunked_tables: loading_sql.TABLE_SUMMARIES,
    loading.input_validation_report: loading_sql.INPUT_VALIDATION_REPORT,
    loading.purchase_time_split: loading_sql.PURCHASE_TIME_SPLIT,
    loading.purchase_month_layout: loading_sql.MONTHLY_ROW_COUNTS,
    loading.purchase_consolidation: loading_sql.CONSOLIDATED_PURCHASES,
    loading.text_date_split: loading_sql.TEXT_DATE_SPLIT,
    loading.daily_chunk_merge: loading_sql.LATEST_DELIVERIES,
    loading.split_overlap_report: loading_sql.SPLIT_OVERLAP_REPORT,
    imports.warm_lists_import: imports_sql.WARM_LIST_ROWS,
    imports.unreadable_list_files: imports_sql.UNREADABLE_LIST_FILES,
    imports.submission_import: imports_sql.SUBMISSION_ROWS,
    imports.rejected_submission_lines: imports_sql.REJECTED_SUBMISSION_LINES,
    imports.submission_validation_report: imports_sql.SUBMISSION_VALIDATION_REPORT,
    customers.enriched_purchases: customers_sql.ENRICHED_PURCHASES,
    customers.customer_item_history: customers_sql.CUSTOMER_ITEM_HISTORY,
    customers.frequency_features: customers_sql.FREQUENCY_FEATURES,
    customers.customer_profiles: customers_sql.CUSTOMER_PROFILES,
    customers.customer_top_categories: customers_sql.CUSTOMER_TOP_CATEGORIES,
    customers.customer_price_bands: customers_sql.CUSTOMER_PRICE_BANDS,
    customers.repeat_purchase_items: customers_sql.REPEAT_PURCHASE_ITEMS,
    items.best_sellers: items_sql.BEST_SELLERS,
    items.item_popularity: items_sql.ITEM_POPULARITY,
    items.popular_candidates: items_sql.POPULAR_CANDIDATES,
    items.category_trending_items: items_sql.CATEGORY_TRENDING_ITEMS,
    items.similar_items: items_sql.SIMILAR_ITEMS,
    items.item_attribute_index: items_sql.ITEM_ATTRIBUTE_INDEX,
    items.business_rule_lists: items_sql.BUSINESS_RULE_LISTS,
    items.business_candidates: items_sql.BUSINESS_CANDIDATES,
    links.copurchase_pairs: links_sql.COPURCHASE_PAIRS,
    links.item_links: links_sql.ITEM_LINKS,
    links.incremental_item_links: links_sql.LINK_CHANGES,
    links.item_link_clusters: links_sql.ITEM_LINK_CLUSTERS,
    links.multi_hop_item_links: links_sql.MULTI_HOP_ITEM_LINKS,
    links.next_item_transitions: links_sql.NEXT_ITEM_TRANSITIONS,
    links.top_successors: links_sql.TOP_SUCCESSORS,
    training.positive_labels: training_sql.POSITIVE_LABELS,
    training.hard_negatives: training_sql.HARD_NEGATIVES,
    training.training_set: training_sql.TRAINING_SET,
    training.feature_density_report: training_sql.FEATURE_DENSITY_REPORT,
    candidates.bought_together_candidates: candidates_sql.BOUGHT_TOGETHER_CANDIDATES,
    candidates.link_candidate_pool: candidates_sql.LINK_CANDIDATE_POOL,
    candidates.collaborative_candidates: candidates_sql.COLLABORATIVE_CANDIDATES,
    candidates.content_candidates: candidates_sql.CONTENT_CANDIDATES,
    candidates.reorder_candidates: candidates_sql.REORDER_CANDIDATES,
    candidates.unified_candidates: candidates_sql.UNIFIED_CANDIDATES,
    candidates.candidate_features: candidates_sql.CANDIDATE_FEATURES,
    candidates.selector_lookup_build: candidates_sql.LOOKUP_SIZES,
    serving.saved_model_scoring: serving_sql.SCORED_WARM_LISTS,
    serving.link_boosted_recommendations: serving_sql.LINK_BOOSTED_RECOMMENDATIONS,
    serving.popular_pool_recommendations: serving_sql.POPULAR_POOL_RECOMMENDATIONS,
    serving.selector_recommendations: serving_sql.SELECTOR_RECOMMENDATIONS,
    serving.cold_start_recommendations: serving_sql.COLD_START_RECOMMENDATIONS,
    serving.submission_export: serving_sql.SUBMISSION_RECORDS,
    serving.recommendation_store_upsert: serving_sql.MERGED_LISTS,
    evaluation.target_segments: evaluation_sql.TARGET_SEGMENTS,
    evaluation.customer_precision: evaluation_sql.CUSTOMER_PRECISION,
    evaluation.submission_precision_by_segment: evaluation_sql.PRECISION_BY_SEGMENT,
    evaluation.warm_list_precision: evaluation_sql.WARM_LIST_PRECISION,
    evaluation.candidate_source_precision: evaluation_sql.CANDIDATE_SOURCE_PRECISION,
    evaluation.candidate_budget_recall: evaluation_sql.CANDIDATE_BUDGET_RECALL,
    evaluation.cold_list_period_comparison: evaluation_sql.COLD_LIST_PERIOD_COMPARISON,
    evaluation.monthly_repurchase_report: evaluation_sql.MONTHLY_REPURCHASE_REPORT,
    evaluation.monthly_link_backtest: evaluation_sql.MONTHLY_LINK_BACKTEST,
    evaluation.link_setting_sweep: evaluation_sql.LINK_SETTING_SWEEP,
    evaluation.recommendation_coverage: evaluation_sql.RECOMMENDATION_COVERAGE,
    evaluation.recommender_head_to_head: evaluation_sql.RECOMMENDER_HEAD_TO_HEAD,
    evaluation.target_outcomes: evaluation_sql.TARGET_OUTCOMES,
    evaluation.missed_purchase_causes: evaluation_sql.MISSED_PURCHASE_CAUSES,
    evaluation.feature_drift_report: evaluation_sql.FEATURE_DRIFT,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small jobs are latency-bound, so run them concurrently."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["job"], test.callspec.params["shop"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job, shop): pool.submit(run_job, job, request.getfixturevalue(shop))
        for job, shop in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop", "empty_shop"])
def test_job_matches_reference_sql(request, results, job, shop):
    expected = run_sql(SQL_BY_JOB[job], request.getfixturevalue(shop))
    assert_same_table(results[job, shop].result(), expected)
