"""Atomic publishing of versioned outputs.

An output is a folder of numbered versions. Each is written to a new subfolder and committed by
creating a marker file, so readers see either the old or the new result, never a mix, even on
storage without atomic renames. Nothing is deleted; retention is left to the storage layer.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketwise.functions.parallel import run_concurrently
from basketwise.sources.folders import Folder
from basketwise.sources.schemas import empty_table

_MARKER = "_PUBLISHED"
_PUBLISHED_VERSION_PATTERN = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+)-(?P<label>\w+)-\w+)/{_MARKER}"
)


class Version(NamedTuple):
    number: int
    label: str
    path: str


def label_for(*settings: object) -> str:
    """Return a short hash of the settings for use as a version label."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


def list_versions(spark: SparkSession, output: str) -> list[Version]:
    """Return the published versions of an output, oldest first."""
    matches = map(
        _PUBLISHED_VERSION_PATTERN.fullmatch,
        Folder(spark, output).find(f"v*/{_MARKER}"),
    )
    return sorted(
        Version(int(m["number"]), m["label"], m["path"]) for m in matches if m
    )


def current_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest published version."""
    versions = list_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {output}")
    return versions[-1].path


def resumable_path(spark: SparkSession, output: str, label: str) -> str | None:
    """Return the path of the latest published version if its label matches, otherwise None."""
    versions = list_versions(spark, output)
    return versions[-1].path if versions and versions[-1].label == label else None


@contextmanager
def new_version(
    spark: SparkSession, output: str, label: str = "full", number: int | None = None
) -> Iterator[str]:
    """Yield the path for a new version, and publish it if the block succeeds."""
    if number is None:
        number = (
            max(
                (version.number for version in list_versions(spark, output)), default=-1
            )
            + 1
        )
    folder = Folder(spark, f"{output}/v{number:06d}-{label}-{uuid4().hex[:8]}")
    yield folder.path
    folder.touch(_MARKER)


def publish(
    df: DataFrame, output: str, partition_by: Sequence[str] = (), label: str = "full"
) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``output`` and read it back."""
    spark = df.sparkSession
    with new_version(spark, output, label) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_tables(
    tables: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Publish named tables as a single version to keep them consistent, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, output) as path:
        writes = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        run_concurrently(spark, *writes)
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }


def read_published(spark: SparkSession, output: str, table: str = "") -> DataFrame:
    """Read the latest version at ``output``. Use ``table`` to select from a multi-table output."""
    return spark.read.parquet(f"{current_path(spark, output)}/{table}")


def read_versions(
    spark: SparkSession, versions: Sequence[Version], schema: str, table: str = ""
) -> DataFrame:
    """Return the union of the given versions, or an empty DataFrame if there are none."""
    if not versions:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(
        *[f"{version.path}/{table}" for version in versions]
    )
