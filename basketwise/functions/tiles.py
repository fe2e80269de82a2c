"""Pairwise comparison within buckets, using bounded-size tiles to handle skew."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketwise.functions.parallel import register_pickle_by_value, spread
from basketwise.sources.workspace import materialize

register_pickle_by_value(sys.modules[__name__])

_TILE_KEYS = ("bucket", "left_strip", "right_strip")


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the tiles completed by each batch of sorted rows.

    Most tiles are tiny, so a grouped map's per-group overhead would exceed the comparison cost.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name] for name in _TILE_KEYS])
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        *completed, last = (
            rows[a:b] for a, b in pairwise([0, *starts.tolist(), len(rows)])
        )
        pending = [last]
        yield completed
    yield pending


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], dict],
    schema: pa.Schema,
    rows_per_strip: int,
) -> DataFrame:
    """Compare each left row with each right row in the same ``bucket`` exactly once.

    ``df`` must have ``bucket``, ``id`` and ``is_left`` columns, and is scanned twice. Each side of
    a bucket is hash-partitioned into strips of about ``rows_per_strip`` rows. ``compare`` is called
    once per tile (a pair of strips) and returns the columns of ``schema``. The cross product is
    never materialized as rows.
    """
    is_left = F.col("is_left")
    skewed_buckets_df = materialize(
        df.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_left) / rows_per_strip).alias("left_strips"),
            F.ceil(F.count_if(~is_left) / rows_per_strip).alias("right_strips"),
        )
        .where(F.col("left_strips") * F.col("right_strips") > 1)
    )
    num_left, num_right = (
        F.coalesce(name, F.lit(1)) for name in ("left_strips", "right_strips")
    )
    strip = F.pmod(F.xxhash64("id"), F.when(is_left, num_left).otherwise(num_right))
    other_strips = F.sequence(
        F.lit(0), F.when(is_left, num_right).otherwise(num_left) - 1
    )
    tiled_df = (
        df.join(skewed_buckets_df, "bucket", "left")
        .withColumn("other_strip", F.explode(other_strips))
        .select(
            *df.columns,
            F.when(is_left, strip).otherwise(F.col("other_strip")).alias("left_strip"),
            F.when(is_left, F.col("other_strip")).otherwise(strip).alias("right_strip"),
        )
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            results = []
            for tile in tiles:
                if 0 < (split := tile["is_left"].false_count) < len(tile):
                    results.append(
                        pa.record_batch(
                            compare(tile[split:], tile[:split]), schema=schema
                        )
                    )
            if results:
                yield pa.concat_batches(results)

    sorted_df = spread(tiled_df, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_left", "id"
    )
    return sorted_df.mapInArrow(compare_partition, from_arrow_schema(schema))
