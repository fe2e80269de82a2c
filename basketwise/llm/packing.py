"""Pack tokenized documents into fixed-length training sequences using bounded-space best-fit."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.tokens import TOKEN_ID, tokenize_documents

SEQUENCE_TOKENS = 2048


class BestFitPacker:
    """Online best-fit bin packing with at most ``limit`` open bins.

    A bitmask has bit ``f`` set when an open bin has ``f`` free slots, so the best fit for an item
    is the lowest set bit at or above its size. When a new bin would exceed the limit, the fullest
    open bin (the lowest set bit overall) is closed permanently.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._free_bits = self._open = self._made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the zero-based bin id and the offset within it."""
        if self._free_bits >> size:
            bin_id, free_space = self._take_tightest(size)
        else:
            bin_id, free_space = self._made, self._capacity
            self._made += 1
        if free_space > size:
            if self._open == self._limit:
                self._take_tightest(0)
            self._bins_by_free[free_space - size].append(bin_id)
            self._free_bits |= 1 << free_space - size
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, size: int) -> tuple[int, int]:
        fit_mask = self._free_bits >> size
        free_space = size + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._open -= 1
        return bins.pop(), free_space


def split_into_pieces(sequences: DataFrame, capacity: int) -> DataFrame:
    """Split ``ids`` into pieces of ``capacity`` tokens, with any remainder in the first piece."""
    width = TOKEN_ID.itemsize
    num_tokens = (F.octet_length("ids") / width).cast("long")
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - F.col("piece")) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.col("ids").substr(
        (start * width + 1).cast("int"), ((end - start) * width).cast("int")
    )
    return sequences.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 256,
    docs_per_stream: int = 32_768,
    look_ahead: int = 512,
    payload: Column | str = "ids",
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (token offset in the document),
    ``length``, the ``payload``, ``sequence_id`` and ``offset``. The payload is computed from the
    piece's ``ids`` before the shuffle, so a plan that needs only a checksum shuffles no tokens.

    Pieces are hash-partitioned into independent streams of about ``docs_per_stream`` documents,
    regardless of source, and each stream is packed in one pass by its own :class:`BestFitPacker`.
    Within each window of ``look_ahead`` documents, pieces are sorted longest first so that short
    ones fill the gaps; 1 gives plain arrival order. The result does not depend on input
    partitioning or task retries.

    Null or empty text yields only ``end_id``. Only documents longer than ``capacity`` are split.
    Duplicate rows and rows with a null id are all packed. Empty input gives empty output. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    if min(capacity, open_bins, docs_per_stream, look_ahead) < 1:
        raise ValueError(
            "capacity, open_bins, docs_per_stream and look_ahead must be positive"
        )
    num_docs = docs.count()
    num_streams = num_docs // docs_per_stream + 1
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    stream = F.pmod(piece_hash, F.lit(num_streams)).alias("stream")
    window_id = F.pmod(
        F.xxhash64(piece_hash), F.lit(num_docs // (num_streams * look_ahead) + 1)
    )
    pieces = split_into_pieces(
        tokenize_documents(docs, tokenizer_path, end_id), capacity
    ).select(stream, "doc_id", "piece", "start", "length", payload)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = packer = None
        for batch in batches:
            assignments = []
            for stream_id, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream_id != current_stream:
                    current_stream = stream_id
                    packer = BestFitPacker(capacity, open_bins)
                assignments.append(packer.place(length))
            bin_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            sequence_ids = bin_ids * num_streams + batch["stream"].to_numpy()
            packed_batch = batch.append_column("sequence_id", pa.array(sequence_ids))
            yield packed_batch.append_column("offset", pa.array(offsets))

    return (
        pieces.repartition(num_streams, "stream")
        .sortWithinPartitions(
            "stream", window_id, F.desc("length"), *pieces.columns[1:]
        )
        .mapInArrow(
            pack_partition, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
        )
        .drop("stream")
    )


def packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with its ``ids`` and the
    ``doc_ids`` and ``offsets`` of its pieces, which a trainer uses to build attention masks.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
