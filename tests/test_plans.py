"""Check the physical plan properties needed to scale to large, skewed datasets."""

import pytest

from basketwise.plans import (
    candidates,
    customers,
    evaluation,
    items,
    links,
    serving,
)

# Disable automatic broadcast joins so Spark plans as if every table were large.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        links.item_links,
        items.similar_items,
        candidates.link_candidate_pool,
        candidates.candidate_features,
        serving.cold_start_recommendations,
        evaluation.cold_list_period_comparison,
    ],
)
def test_plan_avoids_cross_joins_and_row_wise_python_udfs(
    session_with, awkward_shop, capsys, job
):
    plan = get_query_plan(job(session_with(NO_BROADCAST_CONF), awkward_shop), capsys)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_top_k_per_group_applies_partial_limit_before_shuffle(
    spark, awkward_shop, capsys
):
    plan = get_query_plan(links.top_successors(spark, awkward_shop), capsys)
    assert "row_number(), 50, Partial" in plan


def test_overall_top_k_avoids_global_sort(spark, awkward_shop, capsys):
    plan = get_query_plan(items.best_sellers(spark, awkward_shop), capsys)
    assert "TakeOrderedAndProject(limit=200" in plan and "rangepartitioning" not in plan
    assert "ReadSchema: struct<item_id:string,created_date:timestamp_ntz>" in plan


def test_transition_branches_reuse_shuffle_exchange(spark, awkward_shop, capsys):
    transitions_df = links.next_item_transitions(spark, awkward_shop)
    transitions_df.collect()
    final_plan = get_query_plan(transitions_df, capsys).partition("== Initial Plan ==")[
        0
    ]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_per_customer_steps_reuse_partitioning(spark, awkward_shop, capsys):
    plan = get_query_plan(customers.frequency_features(spark, awkward_shop), capsys)
    assert plan.count("Exchange hashpartitioning") == 2 and "description" not in plan
