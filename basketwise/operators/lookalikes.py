"""Find customers with similar baskets using approximate nearest-neighbour search.

Each *round* of locality-sensitive hashing (LSH) orders the items by a different hash and assigns
each customer to one group of bounded size. Only pairs within a group are compared. Customers are
grouped by their minimum item hash, which two customers share with probability equal to their
Jaccard similarity (MinHash; Broder, 1997). An oversized group is split again by the two smallest
hashes, and so on (LSH Forest; Bawa et al., 2005). A round therefore shuffles each basket once,
regardless of item popularity.

The number of rounds depends on the data. Rounds continue until a sample of customers, whose exact
nearest neighbours are computed by brute force, meets the recall target.
"""

import logging
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from math import ceil, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.parallel import register_pickle_by_value, spread
from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import total, union_all
from basketwise.sources.workspace import materialize_and_clean_up, materialize

log = logging.getLogger(__name__)

register_pickle_by_value(sys.modules[__name__])

MAX_GROUP_SIZE = 2048
SAMPLED_CUSTOMERS = 2048

_ROUNDS_PER_PASS = 8
# A group is split again once it exceeds this multiple of the target size.
_SLACK = 3
# Hash prefix length for each successive split. The last split uses the whole basket.
_PREFIX_LENGTHS = (1, 2, 3, 6, None)
_ITEMS_PER_BATCH = 1024
_NEIGHBOURS_SCHEMA = "customer_id bigint, neighbour_id bigint, similarity double"

CompareFn = Callable[[pa.Table, pa.Table], pa.Table]


def _iter_basket_overlaps(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch of equal-sized left baskets, yield their row indices and their intersection
    sizes with every right basket."""
    right_items = pc.list_flatten(right["items"]).combine_chunks().dictionary_encode()
    incidence = np.zeros((len(right_items.dictionary) + 1, len(right)), np.uint8)
    incidence[
        right_items.indices, np.arange(len(right)).repeat(right["size"].to_numpy())
    ] = 1
    left_codes = (
        pc.index_in(pc.list_flatten(left["items"]), right_items.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    sizes = left["size"].to_numpy()
    offsets = sizes.cumsum() - sizes
    for size in np.unique(sizes):
        same_size_rows = np.flatnonzero(sizes == size)
        batch_size = ceil(_ITEMS_PER_BATCH / size)
        for rows in np.split(
            same_size_rows, range(batch_size, len(same_size_rows), batch_size)
        ):
            baskets = left_codes[offsets[rows] + np.arange(size)[:, None]]
            yield rows, incidence[baskets].sum(axis=0, dtype=np.min_scalar_type(size))


def _find_nearest_baskets(limit: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return up to ``limit`` nearest right baskets per left basket with similarity >= ``bar``."""
    left_ids, left_sizes, thresholds = (
        left[name].to_numpy() for name in ("id", "size", "bar")
    )
    # Intersection size over the sum of sizes ranks pairs like Jaccard similarity, but is cheaper.
    min_ratios = (thresholds / (1 + thresholds) - 1e-6).astype(np.float32)
    matches = [(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(right), MAX_GROUP_SIZE):
        chunk = right.slice(start, MAX_GROUP_SIZE)
        right_ids = chunk["id"].to_numpy()
        right_sizes = chunk["size"].to_numpy()
        kth = max(len(chunk) - limit - 1, 0)
        for rows, overlaps in _iter_basket_overlaps(left, chunk):
            size_sums = right_sizes + left_sizes[rows[0]]
            ratio = overlaps / size_sums.astype(np.float32)
            cutoffs = np.maximum(
                np.partition(ratio, kth, axis=1)[:, kth], min_ratios[rows]
            )
            row, column = np.divmod(
                np.flatnonzero(ratio >= cutoffs[:, None]), len(chunk)
            )
            overlap = overlaps[row, column]
            matches.append(
                (rows[row], right_ids[column], overlap / (size_sums[column] - overlap))
            )
    row, neighbour, similarity = map(np.concatenate, zip(*matches, strict=True))
    eligible = np.flatnonzero(
        (similarity >= thresholds[row]) & (neighbour != left_ids[row])
    )
    order = eligible[
        np.lexsort((neighbour[eligible], -similarity[eligible], row[eligible]))
    ]
    top_indices = order[
        np.arange(len(order)) - row[order].searchsorted(row[order]) < limit
    ]
    columns = [
        left_ids[row[top_indices]],
        neighbour[top_indices],
        similarity[top_indices],
    ]
    return pa.table(columns, ["customer_id", "neighbour_id", "similarity"])


def _assign_comparison_groups(
    customers: DataFrame, rounds: range, crowd: int
) -> DataFrame:
    """Return one row per customer and round, with the customer's LSH bucket as ``group``."""
    item_hashes = F.sort_array(
        F.transform("items", lambda item: F.xxhash64("group", item))
    )
    assigned = customers.withColumn("group", F.explode(F.lit(list(rounds)))).withColumn(
        "turns", item_hashes
    )
    for length in _PREFIX_LENGTHS:
        sizes = (
            assigned.groupBy("group").count().filter(F.col("count") > _SLACK * crowd)
        )
        oversized = materialize(
            sizes.select("group", F.ceil(F.col("count") / crowd).alias("parts"))
        )
        if oversized.isEmpty():
            break
        prefix = F.slice("turns", 1, length) if length else F.col("turns")
        subgroup = F.pmod(F.xxhash64(prefix), F.col("parts"))
        assigned = assigned.join(oversized, "group", "left")
        assigned = assigned.withColumn("group", F.xxhash64("group", subgroup)).drop(
            "parts"
        )
    return assigned.drop("turns")


def _top_neighbours(pairs: DataFrame, limit: int) -> DataFrame:
    """Deduplicate pairs and keep each customer's ``limit`` nearest neighbours, with ``rank``."""
    order = [F.desc("similarity"), "neighbour_id"]
    return top_per_group(pairs.distinct(), ["customer_id"], order, limit)


def _with_similarity_thresholds(
    customers: DataFrame, neighbours: DataFrame, limit: int
) -> DataFrame:
    """For customers with ``limit`` neighbours, raise ``bar`` to the last neighbour's similarity."""
    thresholds = neighbours.filter(F.col("rank") == limit).selectExpr(
        "customer_id AS id", "similarity"
    )
    joined = spread(customers, "id").join(thresholds, "id", "left")
    return joined.withColumn("bar", F.coalesce("similarity", "bar")).drop("similarity")


def _brute_force_sample_pairs(customers: DataFrame, compare: CompareFn) -> DataFrame:
    """Return pairs that include the exact nearest neighbours of a bounded customer sample."""
    sample = (
        customers.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_CUSTOMERS).toArrow()
    )

    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare(sample, pa.table(batch)).to_batches()

    return customers.mapInArrow(compare_with_sample, _NEIGHBOURS_SCHEMA)


def _meets_recall_target(
    approximate: DataFrame, exact: DataFrame, recall: float
) -> bool:
    """Check whether ``approximate`` recovers, for the customers in ``exact``, either their full
    similarity sum or the fraction ``recall`` of it with a margin of three standard errors.
    """
    sums = [
        pairs.groupBy("customer_id").agg(F.sum("similarity").alias(name))
        for name, pairs in (
            ("best", exact),
            ("got", approximate.join(exact, "customer_id", "left_semi")),
        )
    ]
    residual = F.col("got") - recall * F.col("best")
    approximate_sum, exact_sum, std_error = (
        sums[0]
        .join(sums[1], "customer_id", "left")
        .fillna(0.0, "got")
        .agg(total("got"), total("best"), F.sqrt(total(residual * residual)))
        .first()
    )
    log.info(
        "sampled customers have found %.1f of their best similarity, %.1f",
        approximate_sum,
        exact_sum,
    )
    return approximate_sum >= min(exact_sum - 1e-9, recall * exact_sum + 3 * std_error)


def similar_customers(
    history: DataFrame,
    neighbours: int = 5,
    min_items: int = 5,
    min_similarity: float = 0.2,
    recall: float = 0.95,
    crowd: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return up to ``neighbours`` lookalikes per customer, with exact Jaccard ``similarity``.

    Regardless of customer count, the search runs until it reaches the fraction ``recall`` of the
    optimal similarity sum, as estimated on a sample. ``crowd`` is the target comparison group size.
    """
    baskets = (
        history.groupBy(F.col("customer_id").cast("bigint").alias("id"))
        .agg(F.sort_array(F.collect_list(F.xxhash64("item_id"))).alias("items"))
        .withColumns({"size": F.size("items"), "bar": F.lit(float(min_similarity))})
        .filter(F.col("size") >= min_items)
    )
    # With fewer rounds, too many of the least similar neighbours never share a MinHash value.
    min_rounds = ceil(log1p(-recall) / log1p(-min(min_similarity, 0.5)))
    search = partial(_search_neighbours, baskets, neighbours, recall, min_rounds, crowd)
    return materialize_and_clean_up(history.sparkSession, search)


def _search_neighbours(
    baskets: DataFrame, limit: int, recall: float, min_deals: int, crowd: int
) -> DataFrame:
    all_customers = materialize(baskets)
    # Among customers with identical baskets, limit + 1 are enough to fill any neighbour list.
    representatives = top_per_group(
        spread(all_customers, "items"), ["items"], ["id"], limit + 1
    )
    customers = materialize(representatives.drop("rank"))
    identical_baskets = all_customers.join(
        customers.selectExpr("items", "id AS neighbour_id"), "items"
    )
    pairs = identical_baskets.filter("id <> neighbour_id").selectExpr(
        "id AS customer_id", "neighbour_id", "1D AS similarity"
    )
    neighbours = materialize(_top_neighbours(pairs, limit), replacing=[all_customers])

    num_customers = customers.count()
    compare = partial(_find_nearest_baskets, limit)

    def refine_neighbours(
        neighbours: DataFrame, customers: DataFrame, rounds: range
    ) -> DataFrame:
        num_rows = num_customers * len(rounds) * limit
        groups = spread(
            _assign_comparison_groups(customers, rounds, crowd), "group", work=num_rows
        ).groupBy("group")
        matches = groups.applyInArrow(
            lambda group: compare(group, group), _NEIGHBOURS_SCHEMA
        )
        return _top_neighbours(
            spread(
                union_all([neighbours.drop("rank"), matches]),
                "customer_id",
                work=num_rows,
            ),
            limit,
        )

    if num_customers <= _SLACK * crowd:
        return refine_neighbours(neighbours, customers, range(1)).drop("rank")
    ground_truth = materialize(
        _top_neighbours(_brute_force_sample_pairs(customers, compare), limit)
    )
    for first_round in count(step=_ROUNDS_PER_PASS):
        rounds = range(first_round, first_round + _ROUNDS_PER_PASS)
        neighbours = materialize(
            refine_neighbours(neighbours, customers, rounds), replacing=[neighbours]
        )
        if rounds.stop >= min_deals and _meets_recall_target(
            neighbours, ground_truth, recall
        ):
            return neighbours.drop("rank")
        customers = materialize(
            _with_similarity_thresholds(customers, neighbours, limit),
            replacing=[customers],
        )
