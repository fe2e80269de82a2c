"""Collaborative filtering with latent factors, learned from purchase counts by MLlib's ALS."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions import products
from basketwise.functions.parallel import (
    register_pickle_by_value,
    run_concurrently,
    task_count,
)
from basketwise.functions.ranking import top_per_group
from basketwise.operators.history import build_baskets
from basketwise.settings import COLLABORATIVE_CANDIDATES
from basketwise.sources.workspace import materialize

register_pickle_by_value(products)

CUSTOMERS_PER_BLOCK = 50_000
ITEMS_PER_BLOCK = 50_000
BUYERS_PER_PART = 1_000_000


class LatentFactors(NamedTuple):
    """A factor ``vector`` per ``customer_id`` and per ``item_id``."""

    customers: DataFrame
    items: DataFrame


def _block_id(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def _assign_als_ids(
    history: DataFrame, num_blocks: int, key: str, *salts: str
) -> DataFrame:
    """Assign the 32-bit ids that ALS requires, numbered per block and interleaved to be unique."""
    ids = history.select(key, *salts).distinct()
    # Assign an item's salted keys to consecutive blocks.
    ids = ids.withColumn(
        "block", sum(map(F.col, salts), _block_id(key, num_blocks)) % num_blocks
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("block").orderBy(key, *salts))
        .cast("bigint")
    )
    als_id = position * num_blocks + F.col("block")
    return materialize(ids.select(key, *salts, als_id.alias(f"{key}_no")))


def salt_popular_items(
    history: DataFrame, buyers_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the history with a salt column, ``part``, and the items split into multiple parts.
    ALS processes all ratings for an id in one task, so each part gets its own id."""
    num_parts = F.ceil(F.count("*") / buyers_per_part).alias("parts")
    salted_items = materialize(
        history.groupBy("item_id").agg(num_parts).filter(F.col("parts") > 1)
    )
    salt = F.coalesce(F.pmod(F.hash("customer_id"), F.col("parts")), F.lit(0)).alias(
        "part"
    )
    return (
        history.join(salted_items, "item_id", "left").select(*history.columns, salt),
        salted_items,
    )


def _solve_item_factors(
    ratings: DataFrame, customer_factors: DataFrame, alpha: float, reg_param: float
) -> DataFrame:
    """Run the item step of implicit ALS, pre-aggregating normal equations before the shuffle."""
    vector = F.col("vector").cast("array<double>")
    weight = alpha * F.col("purchase_count")

    def scale_vector(scale: Column) -> Column:
        return F.transform(vector, lambda value: value * scale)

    def outer_product(scale: Column) -> Column:
        return F.flatten(F.transform(vector, lambda value: scale_vector(value * scale)))

    def sum_elementwise(df: DataFrame, terms: Column, *keys: str) -> DataFrame:
        sums = df.select(*keys, F.posexplode(terms)).groupBy(*keys, "pos").sum("col")
        ordered = F.sort_array(
            F.collect_list(F.struct("pos", F.col("sum(col)").alias("sum")))
        )
        return sums.groupBy(*keys).agg(ordered["sum"].alias("sums"))

    (gram,) = sum_elementwise(customer_factors, outer_product(F.lit(1.0))).first()
    rank = math.isqrt(len(gram))

    @F.arrow_udf("array<float>")
    def solve(sums: pa.Array) -> pa.Array:
        buyers, rhs, lhs = np.hsplit(np.array(sums.to_pylist()), [1, 1 + rank])
        matrices = (lhs + gram).reshape(-1, rank, rank) + reg_param * buyers[
            :, None
        ] * np.eye(rank)
        factors = np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]
        return pa.array(factors.tolist(), pa.list_(pa.float32()))

    terms = F.concat(F.lit([1.0]), scale_vector(1 + weight), outer_product(weight))
    equations = sum_elementwise(
        ratings.join(customer_factors, "customer_id"), terms, "item_id"
    )
    return equations.select("item_id", solve("sums").alias("vector"))


def fit_als_factors(
    history: DataFrame,
    rank: int = 16,
    iterations: int = 6,
    alpha: float = 4.0,
    reg_param: float = 0.1,
    seed: int = 0,
    buyers_per_part: int = BUYERS_PER_PART,
) -> LatentFactors:
    """Fit ALS on the history with ``purchase_count`` as implicit feedback.

    An item with more than ``buyers_per_part`` buyers is salted into several ids for training. Its
    final vector is then solved from all of its ratings.
    """
    if history.isEmpty():
        vector = F.array().cast("array<float>").alias("vector")
        return LatentFactors(
            history.select("customer_id", vector), history.select("item_id", vector)
        )
    num_blocks = task_count(history.sparkSession)
    ratings, salted_items = salt_popular_items(history, buyers_per_part)
    customer_ids, item_ids = run_concurrently(
        history.sparkSession,
        lambda: _assign_als_ids(history, num_blocks, "customer_id"),
        lambda: _assign_als_ids(ratings, num_blocks, "item_id", "part"),
    )
    model = ALS(
        userCol="customer_id_no",
        itemCol="item_id_no",
        ratingCol="purchase_count",
        implicitPrefs=True,
        rank=rank,
        maxIter=iterations,
        alpha=alpha,
        regParam=reg_param,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings.join(customer_ids, "customer_id").join(item_ids, ["item_id", "part"]))

    def restore_ids(factors: DataFrame, id_map: DataFrame, key: str) -> DataFrame:
        return id_map.join(factors.toDF(f"{key}_no", "vector"), f"{key}_no").select(
            key, "vector"
        )

    customer_factors = restore_ids(model.userFactors, customer_ids, "customer_id")
    item_factors = restore_ids(model.itemFactors, item_ids, "item_id")
    if salted_items.isEmpty():
        return LatentFactors(customer_factors, item_factors)
    solved = _solve_item_factors(
        history.join(salted_items, "item_id", "left_semi"),
        customer_factors,
        alpha,
        reg_param,
    )
    return LatentFactors(
        customer_factors,
        item_factors.join(salted_items, "item_id", "left_anti").unionByName(solved),
    )


def recommend_unpurchased_items(
    factors: LatentFactors,
    history: DataFrame,
    limit: int = COLLABORATIVE_CANDIDATES,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each customer's top unpurchased items by dot product (``score``).

    Uses block matrix multiplication: each task multiplies one customer block by one item block
    and emits only the top ``limit`` items per customer. Purchased items are masked before the
    limit is applied, so even a customer who purchased thousands gets a full list.
    """

    def score_block(customers: pa.Table, items: pa.Table) -> pa.Table:
        return products.top_k_by_dot_product(customers, items, limit)

    parallelism = history.sparkSession.sparkContext.defaultParallelism
    customer_blocks = max(
        parallelism, math.ceil(factors.customers.count() / CUSTOMERS_PER_BLOCK)
    )
    item_blocks = max(1, math.ceil(factors.items.count() / items_per_block))

    def replicate_to_tiles(
        df: DataFrame, start: Column, count: int, step: int
    ) -> DataFrame:
        tiles = F.sequence(start, start + (count - 1) * step, F.lit(step))
        replicated = df.withColumn("tile", F.explode(tiles))
        return replicated.repartitionById(customer_blocks * item_blocks, "tile")

    customers = factors.customers.join(build_baskets(history), "customer_id", "left")
    left = replicate_to_tiles(
        customers,
        _block_id("customer_id", customer_blocks) * item_blocks,
        item_blocks,
        1,
    )
    right = replicate_to_tiles(
        factors.items, _block_id("item_id", item_blocks), customer_blocks, item_blocks
    )
    top_per_tile = (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(
            score_block, "customer_id bigint, rank int, item_id string, score double"
        )
    )
    if item_blocks == 1:
        return top_per_tile
    return top_per_group(
        top_per_tile, ["customer_id"], [F.desc("score"), "item_id"], limit
    )
