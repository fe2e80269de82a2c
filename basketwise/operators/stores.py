"""Persisted results that are updated incrementally. All updates are idempotent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.reports import union_all
from basketwise.operators import copurchase
from basketwise.operators.history import customer_items
from basketwise.periods import Period
from basketwise.settings import LINKS_PER_ITEM, MIN_SUPPORT
from basketwise.sources.schemas import schema_of
from basketwise.sources.stored_tables import KeyedTable
from basketwise.sources.versions import (
    Version,
    current_path,
    label_for,
    new_version,
    publish_tables,
    read_versions,
    list_versions,
)
from basketwise.sources.workspace import materialize, scratch_scope


class DeliveryStore:
    """Purchase feed deduplicated to the highest ``delivery_no`` of each daily chunk.

    Each version holds its new rows and a small manifest of every chunk's current delivery.
    A merge therefore never reads or rewrites existing rows, and switches chunks atomically.
    """

    _DELIVERY = ["chunk_date", "delivery_no"]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def merge(self, deliveries: DataFrame) -> None:
        """Ingest chunks that are new or have a higher ``delivery_no`` than the stored one."""
        old_manifest = self._current(list_versions(self._spark, self._folder))
        chunks = (
            deliveries.select(self._DELIVERY)
            .unionByName(old_manifest)
            .groupBy("chunk_date")
        )
        new_manifest = materialize(
            chunks.agg(F.max("delivery_no").alias("delivery_no"))
        )
        new_delivery_keys = new_manifest.join(old_manifest, self._DELIVERY, "left_anti")
        new_rows = deliveries.join(new_delivery_keys, self._DELIVERY, "left_semi")
        publish_tables({"rows": new_rows, "current": new_manifest}, self._folder)

    def read(self) -> DataFrame:
        versions = list_versions(self._spark, self._folder)
        feed = read_versions(self._spark, versions, schema_of("purchase_feed"), "rows")
        return feed.join(self._current(versions), self._DELIVERY, "left_semi").select(
            feed.columns
        )

    def _current(self, versions: list[Version]) -> DataFrame:
        schema = "chunk_date date, delivery_no int"
        return read_versions(self._spark, versions[-1:], schema, "current")


class ListStore:
    """Recommendation lists keyed by customer. Each list is always replaced in full."""

    _SCHEMA = (
        "customer_id bigint, rank int, item_id string, status string, merge_no int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self._SCHEMA, ["customer_id"])

    def is_new(self) -> bool:
        """Return True if nothing has been merged yet."""
        return self._table.last_batch() < 0

    def merge(self, ranked: DataFrame) -> None:
        """Upsert the lists in ``ranked``, leaving other customers' lists unchanged."""
        existing = self._table.read().select(
            "customer_id", F.lit("replaced").alias("status")
        )
        merge_no = self._table.last_batch() + 1
        updates = (
            ranked.select(
                "customer_id", "rank", "item_id", F.lit(merge_no).alias("merge_no")
            )
            .join(existing.distinct(), "customer_id", "left")
            .fillna("added", "status")
        )
        self._table.upsert(updates, merge_no)

    def read(self) -> DataFrame:
        """Return the lists with their status in the last merge: 'added', 'replaced' or 'kept'."""
        in_last_merge = F.col("merge_no") == self._table.last_batch()
        status = F.when(in_last_merge, F.col("status")).otherwise("kept")
        return self._table.read().withColumn("status", status).drop("merge_no")


class LinkStore:
    """The bought-together table and the state needed to update it incrementally.

    Each version holds its new customer-item pairs, the resulting pair count deltas, the large
    baskets currently excluded from those counts, and the updated links. These are published
    atomically, so an interruption cannot leave the counts inconsistent with the pairs, and a
    stored pair is never counted twice. A version's label ends in its watermark, the last chunk
    date it covers.
    """

    _SCHEMAS = {
        "history": "customer_id bigint, item_id string",
        "set_aside": "customer_id bigint, bit bigint",
        "counts": "code_a bigint, code_b bigint, buyers bigint",
        "links": "item_id_source string, rank int, item_id_rec string, support bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period,
        min_support: int = MIN_SUPPORT,
        links_per_item: int = LINKS_PER_ITEM,
    ):
        self._spark = spark
        self._folder = folder
        self._period = period
        self._min_support = min_support
        self._links_per_item = links_per_item
        self._label = label_for(period, min_support, links_per_item)

    def links(self) -> DataFrame:
        """Return a snapshot of the current links, unaffected by later updates."""
        return self._read("links", current_path(self._spark, self._folder))

    def links_until(self, day: date) -> DataFrame | None:
        """Return the links as of chunk date ``day``, or None if it has not been processed yet."""
        paths_by_day = {
            self._last_day(version): version.path for version in self._versions()
        }
        if day in paths_by_day:
            return self._read("links", paths_by_day[day])
        if max(paths_by_day, default=day) > day:
            raise ValueError(
                f"{self._folder} went past {day} without a version for that day"
            )
        return None

    def fold_in(self, purchases: DataFrame, until: date | None = None) -> None:
        """Merge purchases covering chunks up to ``until`` (default: their latest chunk date) and
        update the links. The input may overlap earlier batches; an exact replay is a no-op.
        """
        versions = self._versions()
        prior_paths = [version.path for version in versions]
        watermark = self._last_day(versions[-1]) if versions else date.min
        until = max(
            until or purchases.agg(F.max("chunk_date")).first()[0] or watermark,
            watermark,
        )
        new_rows = customer_items(purchases, self._period).select(
            "customer_id", "item_id"
        )
        with scratch_scope(self._spark):
            if prior_paths:
                existing = self._read("history", *prior_paths)
                new_rows = materialize(
                    new_rows.join(existing, existing.columns, "left_anti")
                )
                if until == watermark and new_rows.isEmpty():
                    return
            label = f"{self._label}_{until.toordinal()}"
            with new_version(self._spark, self._folder, label) as path:
                new_rows = self._write("history", path, new_rows)
                history = self._read("history", *prior_paths, path)
                largest_baskets = copurchase.largest_baskets(history, self._min_support)
                excluded = self._write("set_aside", path, largest_baskets)
                if prior_paths:
                    self._extend(new_rows, excluded, prior_paths, path)
                else:
                    counts = self._write(
                        "counts", path, copurchase.count_pairs(new_rows, excluded)
                    )
                    self._write("links", path, self._ranked(counts, history, excluded))

    def _extend(
        self,
        new_rows: DataFrame,
        excluded: DataFrame,
        prior_paths: list[str],
        path: str,
    ) -> None:
        existing = self._read("history", *prior_paths)
        prior_excluded = self._read("set_aside", prior_paths[-1])
        prior_excluded_flags = prior_excluded.select(
            "customer_id", F.lit(True).alias("was_aside")
        )
        affected_customers = (
            union_all([new_rows, prior_excluded]).select("customer_id").distinct()
        )
        # Count baskets that are no longer excluded in full, and subtract newly excluded ones.
        baskets = (
            existing.join(affected_customers, "customer_id", "left_semi")
            .join(prior_excluded_flags, "customer_id", "left")
            .select(*existing.columns, F.isnull("was_aside").alias("counted"))
            .unionByName(new_rows.withColumn("counted", F.lit(False)))
        )
        decrements = copurchase.count_pairs(
            existing.join(excluded, "customer_id", "left_semi"), prior_excluded
        )
        increments = copurchase.count_pairs(baskets, excluded)
        self._write(
            "counts",
            path,
            increments.union(decrements.withColumn("buyers", -F.col("buyers"))),
        )

        # A pair's support changes only if both its items are in a basket with new rows.
        history = existing.unionByName(new_rows)
        updated_baskets = history.join(
            new_rows.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        affected_items = materialize(
            updated_baskets.select(F.col("item_id").alias("item_id_source")).distinct()
        )
        counts = self._read("counts", *prior_paths, path)
        for side in "ab":
            item_hash = F.xxhash64("item_id_source").alias(f"code_{side}")
            counts = counts.join(
                affected_items.select(item_hash, F.lit(True).alias(side)),
                f"code_{side}",
                "left",
            )
        pairs = counts.filter("a OR b").groupBy("code_a", "code_b")
        ranked = self._ranked(
            pairs.agg(F.sum("buyers").alias("buyers")), history, excluded
        )
        updated_links = ranked.join(affected_items, "item_id_source", "left_semi")
        unchanged_links = self._read("links", prior_paths[-1]).join(
            affected_items, "item_id_source", "left_anti"
        )
        self._write("links", path, unchanged_links.unionByName(updated_links))

    def _ranked(
        self, counts: DataFrame, history: DataFrame, excluded: DataFrame
    ) -> DataFrame:
        supports = copurchase.finalize_supports(
            counts, history, excluded, self._min_support
        )
        return copurchase.strongest_links(supports, self._links_per_item)

    def _versions(self) -> list[Version]:
        versions = list_versions(self._spark, self._folder)
        if any(not version.label.startswith(f"{self._label}_") for version in versions):
            raise ValueError(f"{self._folder} was built with other settings")
        return versions

    @staticmethod
    def _last_day(version: Version) -> date:
        return date.fromordinal(int(version.label.partition("_")[2]))

    def _read(self, table: str, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(self._SCHEMAS[table])
        return reader.parquet(*[f"{path}/{table}" for path in paths])

    def _write(self, table: str, path: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{table}")
        return self._read(table, path)


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two link tables to compare rank and support; null where a link is absent."""
    before = old.withColumnsRenamed({"rank": "old_rank", "support": "old_support"})
    after = new.withColumnsRenamed({"rank": "new_rank", "support": "new_support"})
    return before.join(after, ["item_id_source", "item_id_rec"], "full")
