"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from basketwise.functions.parallel import partition_count, spread
from basketwise.session import is_local
from basketwise.sources.folders import Folder

# Paths of the scratch tables written by this run. Only these tables can be dropped.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Folder(spark, f"{tempfile.gettempdir()}/basketwise-{uuid4().hex}")
    temp_dir.create_temporary()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{shared_folder(spark)}/basketwise-output-{uuid4().hex}"


@cache
def _scratch_root(spark: SparkSession, shared: str) -> str:
    root = Folder(spark, f"{shared}/basketwise-scratch-{uuid4().hex}")
    root.create_temporary()
    return root.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when its scope or the application ends."""
    return f"{_SCOPE.get() or _scratch_root(spark, shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, drop all scratch tables written inside the ``with`` block."""
    scope_dir = Folder(spark, new_scratch_path(spark))
    scope_dir.create()
    token = _SCOPE.set(scope_dir.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scope_dir.discard_scratch()


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and drop its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def materialize(df: DataFrame, replacing: Sequence[DataFrame] = ()) -> DataFrame:
    """Write ``df`` to a shared scratch table and return a DataFrame that reads from it.

    The table survives executor loss, uses no memory, and gives Spark accurate size
    statistics, so it is broadcast only if it is under the session's broadcast threshold.
    The scratch tables in ``replacing`` are dropped once the write completes.
    """
    materialized_df = _write_and_read_back(df, new_scratch_path(df.sparkSession))
    drop_scratch_tables(*replacing)
    return materialized_df


def materialize_bucketed(df: DataFrame, key: str, in_place: bool = False) -> DataFrame:
    """Like :func:`materialize`, but bucketed so repartitioning, grouping or joining by ``key``
    needs no shuffle. Set ``in_place`` if ``df`` is partitioned by ``key`` but Spark is unaware.
    """
    spark = df.sparkSession
    table_name = f"basketwise_scratch_{uuid4().hex}"
    path = new_scratch_path(spark)
    # Reading the key back under an alias also preserves its partitioning through a union.
    partitioned_df = (df if in_place else spread(df, key)).withColumnRenamed(
        key, "bucket_key"
    )
    writer = partitioned_df.write.bucketBy(partition_count(spark), "bucket_key").sortBy(
        "bucket_key"
    )
    writer.saveAsTable(
        table_name, format="parquet", path=unquote(Folder(spark, path).uri)
    )
    materialized_df = spark.table(table_name).withColumnRenamed("bucket_key", key)
    # The catalog entry only declares the bucketing. The table is external, so its files remain.
    spark.sql(f"DROP TABLE {table_name}")
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. They must no longer be in use.

    Any other DataFrame is ignored, including one derived from a scratch table.
    """
    for table in tables:
        if path := _SCRATCH_TABLES.pop(table, None):
            Folder(table.sparkSession, path).discard_scratch()
