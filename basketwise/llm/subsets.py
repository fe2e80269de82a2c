"""Prefiltered joins between a table of long texts and a table of ids, to reduce shuffle volume.

A bitmap of hashed ids (at most 16 MB) rules out most non-matching rows on the map side. Only
candidate rows reach the exact join, so false positives cost time but never change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_ID = 32
_MAX_WORDS = 1 << 21


def _might_contain(ids_df: DataFrame, key: str) -> Column:
    num_words = min(ids_df.count() * _BITS_PER_ID // 64 + 1, _MAX_WORDS)
    bit_index = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(num_words * 64)).cast(
        "int"
    )
    word = F.shiftright(bit_index, 6)
    bit = bit_index % 64
    empty_bitmap = ids_df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bitmap = (
        empty_bitmap.union(
            ids_df.select(word, F.call_function("shiftleft", F.expr("1L"), bit))
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return F.getbit(F.get(bitmap.scalar(), word), bit) == 1


def prefiltered_inner_join(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` with the materialized ``ids_df`` on an integer ``key``."""
    return df.filter(_might_contain(ids_df, key)).join(ids_df, key)


def prefiltered_anti_join(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is null or absent from the materialized ``ids_df``."""
    might_match = _might_contain(ids_df, key)
    return df.filter(~might_match).unionByName(
        df.filter(might_match).join(ids_df, key, "left_anti")
    )
