"""Validate pair counts, incremental refreshes and graph algorithms against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.operators import copurchase, graph
from basketwise.operators.stores import LinkStore
from basketwise.periods import ALL_TIME
from basketwise.plans import links, links_sql
from basketwise.sources.versions import read_published, list_versions
from tests.compare import rows, run_sql
from tests.shops import make_dataframe, history_of, make_purchase

LINK_SCHEMA = "item_id_source string, item_id_rec string"


def generate_random_baskets(num_customers=90):
    """Generate small baskets plus four large ones, more than can skip expansion at min_support=3."""
    rng = random.Random(3)
    items = [f"{number:03d}" for number in range(38)] + ["", "é"]
    sizes = [40, 40, 33, 25] + [rng.randint(1, 7) for _ in range(num_customers - 4)]
    return {
        n: {*rng.sample(items, size), *items[: n % 9]} for n, size in enumerate(sizes)
    }


def compute_expected_supports(baskets, min_support):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_support
    )


@pytest.mark.parametrize(
    ("min_support", "tile"), [(1, 7), (2, 1), (3, 8), (3, 128), (70, 5)]
)
def test_pair_supports_are_exact_across_thresholds_and_tile_sizes(
    spark, min_support, tile
):
    baskets = generate_random_baskets()
    actual_df = copurchase.pair_supports(
        history_of(spark, baskets), min_support, tile=tile
    )
    assert (
        rows(actual_df)
        == compute_expected_supports(baskets.values(), min_support)
        != []
    )


def test_largest_baskets_skip_pair_expansion(spark):
    all_items = [str(number) for number in range(3000)]
    history_df = history_of(spark, {1: all_items, 2: all_items, 3: ["5", "6"]})
    largest_baskets = copurchase.largest_baskets(history_df, 3)
    assert rows(copurchase.count_pairs(history_df, largest_baskets), "buyers") == [(1,)]
    assert rows(copurchase.pair_supports(history_df, 3)) == [("5", "6", 3)]


def test_tiles_are_independent_of_row_order(spark):
    items = [str(number) for number in range(10)]
    forward_tiles, reversed_tiles = (
        rows(copurchase.basket_tiles(history_of(spark, {1: ordered_items}), tile=3))
        for ordered_items in (items, items[::-1])
    )
    assert forward_tiles == reversed_tiles and len(forward_tiles) == 10


def test_item_hash_collision_raises_error(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    with pytest.raises(Exception, match="same hash as another item id"):
        rows(
            copurchase.pair_supports(history_of(spark, {1: ["a", "b"]}), min_support=1)
        )


def test_link_store_matches_rebuild_after_overlapping_batches_and_failure(
    spark, tmp_path, monkeypatch
):
    baskets = generate_random_baskets(30)
    purchases = [
        make_purchase(c, item, "2024-12-01")
        for c in baskets
        for item in sorted(baskets[c])
    ]
    random.Random(4).shuffle(purchases)
    store = LinkStore(spark, str(tmp_path), ALL_TIME, links_per_item=100)
    store.fold_in(make_dataframe(spark, "purchases", purchases[:60]))
    initial_links = rows(store.links())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(copurchase, "strongest_links", lambda *_: 1 / 0)
        store.fold_in(make_dataframe(spark, "purchases", purchases[40:200]))
    assert rows(store.links()) == initial_links

    store.fold_in(make_dataframe(spark, "purchases", purchases[40:200]))
    store.fold_in(make_dataframe(spark, "purchases", purchases[100:]))
    unique_pairs_df = store.links().filter("item_id_source < item_id_rec").drop("rank")
    assert rows(unique_pairs_df) == compute_expected_supports(baskets.values(), 3)
    lower_support_store = LinkStore(spark, str(tmp_path), ALL_TIME, min_support=2)
    with pytest.raises(ValueError, match="other settings"):
        lower_support_store.fold_in(make_dataframe(spark, "purchases", []))


def test_refresh_writes_only_deltas_and_does_not_expand_new_large_basket(
    spark, tmp_path
):
    old_baskets = {1: "abcd", 2: "abcde", 3: "ab", 4: "xy", 5: "xy", 6: "xy"}
    new_baskets = {7: [*"abc", *map(str, range(3000))]}
    store = LinkStore(spark, str(tmp_path), ALL_TIME)
    for baskets in (old_baskets, new_baskets):
        purchases = [
            make_purchase(c, item, "2024-12-01") for c in baskets for item in baskets[c]
        ]
        store.fold_in(make_dataframe(spark, "purchases", purchases))
    # Basket 7 displaces basket 1 from the unexpanded set, so only basket 1's six pairs are written.
    assert read_published(spark, str(tmp_path), "counts").count() == 6
    unique_pairs_df = store.links().filter("item_id_source < item_id_rec").drop("rank")
    assert rows(unique_pairs_df) == compute_expected_supports(
        (old_baskets | new_baskets).values(), 3
    )


def test_incremental_refresh_is_idempotent(spark, small_shop, tmp_path):
    first, second = (
        rows(links.incremental_item_links(spark, small_shop, tmp_path)) for _ in "12"
    )
    assert first == second and any(row[2:4] != row[4:] for row in first)
    assert len(list_versions(spark, f"{tmp_path}/link_store")) == 2


def test_clusters_are_connected_components_of_mutual_links(spark):
    chain = [f"{number:03d}" for number in range(150)]
    random.Random(5).shuffle(chain)
    mutual = [*pairwise(chain), ("x", "y"), ("y", "z"), ("z", "x")]
    edges = [
        *mutual,
        *[(b, a) for a, b in mutual],
        ("x", "000"),
        ("alone", "y"),
        ("y", "sink"),
    ]
    clusters_df = graph.link_clusters(spark.createDataFrame(edges, LINK_SCHEMA))
    expected = [(item, "000", 150) for item in sorted(chain)] + [("alone", "alone", 1)]
    assert rows(clusters_df) == expected + [(item, "x", 3) for item in "xyz"]


def test_reachable_items_counts_only_shortest_paths(spark):
    edges = [tuple(edge) for edge in ("ab", "ac", "bc", "bd", "cd", "da", "de", "ef")]
    reachable_df = graph.reachable_items(spark.createDataFrame(edges, LINK_SCHEMA))
    reachable_from_a_df = reachable_df.filter("item_id_source = 'a'").drop(
        "item_id_source"
    )
    assert rows(reachable_from_a_df) == [
        ("b", 1, 1),
        ("c", 1, 1),
        ("d", 2, 2),
        ("e", 3, 2),
    ]


def compute_expected_page_rank(edges):
    node_index = {
        item: n for n, item in enumerate({item for edge in edges for item in edge[:2]})
    }
    counts = np.zeros((len(node_index), len(node_index)))
    for source, target, count in edges:
        counts[node_index[source], node_index[target]] = count
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T,
        np.full(len(node_index), 0.15),
    )
    return {item: scores[n] / len(node_index) for item, n in node_index.items()}


def test_page_rank_with_self_loops_cycles_and_dangling_nodes(spark):
    edges = [("a", "b", 9), ("b", "a", 1), ("c", "c", 4), ("d", "a", 1), ("d", "d", 50)]
    edges += [("", "c", 2)] + [
        ("hub", f"end{number}", number + 1) for number in range(40)
    ]
    transitions_df = spark.createDataFrame(
        edges, ["item_id", "next_item_id", "transitions"]
    )
    scores = dict(rows(graph.page_rank(transitions_df)))
    assert scores == pytest.approx(compute_expected_page_rank(edges), rel=1e-4)


def test_page_rank_job_on_edge_case_and_empty_datasets(spark, awkward_shop, empty_shop):
    transitions = run_sql(links_sql.NEXT_ITEM_TRANSITIONS, awkward_shop)
    expected = compute_expected_page_rank(
        [tuple(row.values()) for row in transitions.to_pylist()]
    )
    scores = dict(rows(links.transition_pagerank(spark, awkward_shop)))
    assert scores == pytest.approx(expected, rel=1e-4)
    assert rows(links.transition_pagerank(spark, empty_shop)) == []
