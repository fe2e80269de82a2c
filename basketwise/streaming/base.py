"""Common source, checkpoint and purchase replay logic for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketwise.functions.parallel import task_count
from basketwise.periods import ALL_TIME, Period
from basketwise.session import is_local, unless_set
from basketwise.sources.folders import Folder
from basketwise.sources.schemas import COLUMNS
from basketwise.sources.stored_tables import KeyedTable
from basketwise.sources.stored_types import ParquetSource
from basketwise.sources.tables import Data, fingerprint_files, require_table
from basketwise.sources.versions import (
    label_for,
    publish,
    resumable_path,
    list_versions,
)
from basketwise.sources.workspace import scratch_scope

REPLAY_BATCHES = 3

# State grows with the number of customers, so on a cluster store it on disk, not on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _as_source(chunks: str | ParquetSource) -> ParquetSource:
    if isinstance(chunks, ParquetSource):
        return chunks
    return ParquetSource("purchases", chunks, COLUMNS["purchases"])


class PurchaseStream(ABC):
    """A job that consumes purchase chunks and stores its tables and checkpoint in ``folder``.

    No job sets a watermark: rows can arrive weeks late and must still be counted.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period = ALL_TIME):
        self.spark = spark
        self.folder = folder
        self.period = period

    @abstractmethod
    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink for the purchase stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, chunks: str | ParquetSource, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Stream Parquet files from ``chunks``, a directory or glob, resuming from the checkpoint.

        Files are tracked by path, so changing the source path after the first run is an error.
        """
        source = _as_source(chunks)
        self._keep_to(source.path)
        # By default Spark skips files that are a week older than the newest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.writer(source.read(reader))
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        defaults = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        with unless_set(
            self.spark,
            defaults if is_local(self.spark) else defaults | ROCKSDB_STATE_CONF,
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, chunks: str | ParquetSource, files_per_batch: int | None = None
    ) -> None:
        """Process the chunks that have arrived since the last run, then stop."""
        self.start(chunks, files_per_batch, availableNow=True).awaitTermination()

    def replay(self, data_dir: Data, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Process any new purchases in ``data_dir`` and return the job's result.

        Any number of chunk files or directories are streamed in place, in about ``num_batches``
        micro-batches. Spark cannot stream a single-file table, so its rows are staged in spans
        of chunk dates. If the file is later replaced, only the added rows are staged.
        """
        source = require_table(self.spark, data_dir, "purchases")
        table = Folder(self.spark, source.path)
        if not table.is_file():
            num_files = (
                table.count("*.parquet")
                or table.count("*=*/*.parquet")
                or table.count("")
            )
            self.catch_up(source, files_per_batch=max(num_files // num_batches, 1))
            return self.result()

        inbox = _as_source(f"{self.folder}/inbox/*")
        label = label_for(fingerprint_files(self.spark, source))
        self._keep_to(inbox.path)
        self._deliver_spans(inbox)
        if resumable_path(self.spark, f"{self.folder}/replay", label) is None:
            purchases = source.read(self.spark.read)
            if Folder(self.spark, inbox.path).count(""):
                purchases = purchases.exceptAll(inbox.read(self.spark.read))
            replay_df = self._with_spans(purchases, num_batches)
            publish(
                replay_df, f"{self.folder}/replay", partition_by=["span"], label=label
            )
            self._deliver_spans(inbox)
        return self.result()

    def _keep_to(self, path: str) -> None:
        job_dir = Folder(self.spark, self.folder)
        marker = f"source-{label_for(Folder(self.spark, path).uri)}"
        if job_dir.has(marker):
            return
        if job_dir.count("source-*"):
            raise ValueError(
                f"{self.folder} follows other files than {path}; use a new folder"
            )
        job_dir.touch(marker)

    def _with_spans(self, purchases: DataFrame, num_spans: int) -> DataFrame:
        """Add a ``span`` column that bins rows by chunk date quantiles within the job's period."""
        day = F.unix_date("chunk_date")
        quantiles = F.percentile(day, [(i + 1) / num_spans for i in range(num_spans)])
        upper_bounds = self.period.select(purchases).agg(quantiles).first()[0] or []
        span = sum(
            (F.when(day > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
            F.lit(0),
        )
        return purchases.withColumn("span", span)

    def _deliver_spans(self, inbox: ParquetSource) -> None:
        """Finish any interrupted run, then stage and process the pending spans, oldest first."""
        inbox_dir = Folder(self.spark, f"{self.folder}/inbox")
        if inbox_dir.count("*"):
            self.catch_up(inbox)
        for version in list_versions(self.spark, f"{self.folder}/replay")[-1:]:
            pending = Folder(self.spark, version.path).find("span=*")
            for span, span_path in sorted(
                (int(path.rpartition("=")[2]), path) for path in pending
            ):
                inbox_dir.take(span_path, f"{version.number}-{span}")
                self.catch_up(inbox)


def make_upsert_handler(
    table: KeyedTable,
    get_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that upserts each micro-batch's changes exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # Spark commits its state store only after the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                table.upsert(get_changes(batch_df), batch_id)

    return upsert_batch
