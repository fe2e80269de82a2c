"""Locate and load a job's input tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.sources.chunks import locate_chunks
from basketwise.sources.folders import Folder
from basketwise.sources.schemas import COLUMNS
from basketwise.sources.stored_types import ParquetSource, stored_types
from basketwise.sources.submission import read_lines
from basketwise.sources.versions import list_versions
from basketwise.sources.warm_lists import read_list_files

log = logging.getLogger(__name__)

# File extension and reader for each table that can also be supplied as raw text files.
_TEXT_READERS = {
    "prior_rec_files": ("json", read_list_files),
    "prior_submission": ("csv", read_lines),
}


@dataclass(frozen=True)
class DataFolder:
    """A folder of input tables, accepted by every job in place of a plain path.

    The namespaces are prepended to the chunk prefixes of the main export and the secondary feed.
    ``warm_lists`` (JSON) and ``submission`` (CSV) override the folder's own inputs with a path to
    other files or to another job's output.
    """

    path: str
    chunk_namespace: str = ""
    feed_namespace: str = ""
    warm_lists: str | None = None
    submission: str | None = None

    @classmethod
    def of(cls, data_dir: "Data") -> "DataFolder":
        return data_dir if isinstance(data_dir, cls) else cls(str(data_dir))


Data = str | DataFolder


def _current(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its latest published version, or return it unchanged if it has none."""
    versions = list_versions(spark, path)
    return versions[-1].path if versions else path


def locate_table(
    spark: SparkSession, data_dir: Data, table: str
) -> ParquetSource | None:
    """Locate ``<table>.parquet``, falling back to chunks; warn and return None if neither exists."""
    data_folder = DataFolder.of(data_dir)
    if Folder(spark, data_folder.path).has(f"{table}.parquet"):
        path = _current(spark, f"{data_folder.path}/{table}.parquet")
        footer = Folder(spark, path).parquet_footer()
        return ParquetSource(
            table, path, stored_types(footer) if footer else COLUMNS[table]
        )
    namespace = (
        data_folder.feed_namespace
        if table == "purchase_feed"
        else data_folder.chunk_namespace
    )
    chunk_source = locate_chunks(spark, data_folder.path, table, namespace)
    if chunk_source is None:
        log.warning("input table %s is missing from %s", table, data_folder.path)
    return chunk_source


def require_table(spark: SparkSession, data_dir: Data, table: str) -> ParquetSource:
    """Like :func:`locate_table`, but raise ``FileNotFoundError`` if the table is missing."""
    source = locate_table(spark, data_dir, table)
    if source is None:
        raise FileNotFoundError(
            f"{DataFolder.of(data_dir).path} holds no {table} table"
        )
    return source


def read_table(spark: SparkSession, data_dir: Data, table: str) -> DataFrame:
    """Read a table with its declared schema, after validating the stored schema against it."""
    data_folder = DataFolder.of(data_dir)
    if table in _TEXT_READERS:
        extension, read_text = _TEXT_READERS[table]
        if override_path := (
            data_folder.warm_lists if extension == "json" else data_folder.submission
        ):
            return read_text(spark, _current(spark, override_path))
        folder = Folder(spark, data_folder.path)
        if folder.has(f"{table}.{extension}") and not folder.has(f"{table}.parquet"):
            return read_text(spark, f"{data_folder.path}/{table}.{extension}")
    return require_table(spark, data_folder, table).read(spark.read)


def fingerprint_files(spark: SparkSession, *sources: ParquetSource) -> int:
    """Return a metadata hash that changes when a source file is added, deleted or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([source.path for source in sources])
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
