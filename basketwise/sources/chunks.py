"""Tables stored as multiple Parquet chunks in one folder, identified by file name prefix."""

import logging
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.parallel import task_count
from basketwise.sources.folders import Folder
from basketwise.sources.schemas import SchemaMismatch
from basketwise.sources.stored_types import ParquetSource, stored_types
from basketwise.sources.task_files import open_store

log = logging.getLogger(__name__)

# File name prefixes used by the exporters.
CHUNK_PREFIXES = {
    "item_catalog": "item_chunk_",
    "user_accounts": "user_chunk_",
    "purchases": "purchase_history_daily_chunk_",
    "purchase_feed": "purchase_history_daily_chunk_",
}
# Captures the day partition, task number and file counter from a Spark part file path.
_PART_FILE = r".*/parts/(?:day=([^/]*)/)?part(-[0-9]+).*[-.](c[0-9]+)\..*"


def _list_file_uris(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(F.col("_metadata.file_path").alias("uri"))


def locate_chunks(
    spark: SparkSession, folder: str, table: str, namespace: str = ""
) -> ParquetSource | None:
    """Return a source covering a table's chunks, or warn and return None if no files match.

    Raises ``SchemaMismatch`` if a chunk conflicts with the declared schema or with the other
    chunks, since Spark would silently read nulls. ``namespace`` is prepended to the table's prefix.
    """
    if table not in CHUNK_PREFIXES:
        return None
    prefix = namespace + CHUNK_PREFIXES[table]
    if not Folder(spark, folder).count(f"{prefix}*.parquet"):
        log.warning("no file with prefix %r in %s", prefix, folder)
        return None
    pattern = f"{folder}/{prefix}*.parquet"
    most_common, *mismatches = (
        _read_distinct_schemas(_list_file_uris(spark, pattern))
        .orderBy(F.desc("files"))
        .take(2)
    )
    source = ParquetSource(table, pattern, dict(most_common.layout))
    for mismatch in mismatches:
        mismatched_columns = {
            name
            for name, _ in dict(most_common.layout).items()
            ^ dict(mismatch.layout).items()
        }
        raise SchemaMismatch(
            f"{mismatch.example} differs from the other chunks in {sorted(mismatched_columns)}"
        )
    return source


def _read_distinct_schemas(files_df: DataFrame) -> DataFrame:
    """Return each distinct schema with a file count and example URI. Tasks read only footers."""

    @F.arrow_udf("array<array<string>>")
    def read_schemas(uris: pa.Array) -> pa.Array:
        schemas = []
        for fs, path in map(open_store, uris.to_pylist()):
            footer = parquet.read_metadata(path, filesystem=fs)
            schemas.append(sorted(stored_types(footer).items()))
        return pa.array(schemas, pa.list_(pa.list_(pa.string())))

    files_by_schema = files_df.withColumn("layout", read_schemas("uri")).groupBy(
        "layout"
    )
    return files_by_schema.agg(
        F.count("*").alias("files"), F.min("uri").alias("example")
    )


def write_chunks(df: DataFrame, folder: str, table: str) -> None:
    """Write a table as chunk files, partitioned by ``chunk_date`` if that column exists."""
    spark = df.sparkSession
    prefix = CHUNK_PREFIXES[table]
    if Folder(spark, folder).count(f"{prefix}*.parquet"):
        raise FileExistsError(f"{folder} already holds {prefix} files")
    num_partitions = max(2, task_count(spark))
    if "chunk_date" in df.columns and not df.isEmpty():
        # Range partitioning keeps a low-volume day in one file and splits high-volume days.
        partitioned_df = df.repartitionByRange(
            num_partitions, "chunk_date", F.xxhash64(*df.columns)
        )
        writer = partitioned_df.withColumn(
            "day", F.col("chunk_date")
        ).write.partitionBy("day")
    else:
        writer = df.repartition(num_partitions).write

    # Spark generates its own file names, so write to a staging folder and rename on the executors.
    staging = Folder(spark, f"{folder}/staging-{uuid4().hex}")
    staging.create_temporary()
    writer.parquet(f"{staging.path}/parts")
    target_uri = Folder(spark, folder).uri

    def rename_part_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, target_path = open_store(target_uri)
        for batch in batches:
            for uri, file_name in zip(
                batch["uri"].to_pylist(), batch["name"].to_pylist()
            ):
                # Keep retries idempotent: a failed task attempt may have moved the file already.
                if not fs.get_file_info(f"{target_path}/{file_name}").is_file:
                    fs.move(open_store(uri)[1], f"{target_path}/{file_name}")
            yield batch

    chunk_suffix = F.regexp_replace("uri", _PART_FILE, "$1$2$3")
    part_files_df = _list_file_uris(spark, f"{staging.path}/parts")
    renames_df = part_files_df.withColumn(
        "name", F.concat(F.lit(prefix), chunk_suffix, F.lit(".parquet"))
    )
    renames_df.mapInArrow(rename_part_files, renames_df.schema).write.format(
        "noop"
    ).mode("append").save()
    staging.discard_scratch()
