"""Deterministic, size-bounded sampling for model training."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``keys``. The sample may be slightly smaller.

    Returns ``df`` unchanged if it is already within the limit.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    log.info("fitting on a sample of at most %d of %d rows", limit, row_count)
    hash_bucket = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(row_count))
    return df.filter(hash_bucket < limit).orderBy(hash_bucket, *keys).limit(limit)
