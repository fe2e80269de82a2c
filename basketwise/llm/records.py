"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A ``.rec`` file is a sequence of frames, one per document::

    uint64 length | uint32 checksum of length | payload | uint32 checksum of payload
    payload:  int64 doc_id | uint8 has_id flag | uint8 bytes per token id (2 or 4) | token ids

Checksums are masked CRC-32 values (rotated right by 15 bits, plus a constant), so they remain
effective on data that itself contains checksums. The ``.idx`` sidecar file has three uint64
values per frame: its offset, its size and the number of preceding tokens in the file.

Each task attempt writes to unique file names. A Parquet ``manifest``, committed by Spark,
lists the files from successful attempts, and readers open only those.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.functions.parallel import spread
from basketwise.llm.batches import lengths_to_offsets, pack, run_starts, unpack
from basketwise.llm.tables import select_id_and_text
from basketwise.llm.tokens import TOKEN_ID, make_batch_encoder
from basketwise.sources.folders import Folder
from basketwise.sources.task_files import open_store
from basketwise.sources.versions import current_path, new_version

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8
_INDEX_ENTRY = np.dtype([("offset", "<u8"), ("size", "<u8"), ("tokens_before", "<u8")])
_MANIFEST_SCHEMA = (
    "task long, part long, name string, records long, tokens long, bytes long"
)
_BUFFER_BYTES = 1 << 21


class CorruptRecord(ValueError):
    """Raised when stored bytes do not match their length, checksum or manifest."""


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def to_frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def from_frame(frame: bytes) -> tuple[int | None, np.ndarray]:
    prefix_size = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = frame[prefix_size:-_CHECKSUM_BYTES]
    checksum = frame[-_CHECKSUM_BYTES:]
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    if frame[:prefix_size] != length + _checksum(length):
        raise CorruptRecord(
            "the length of a record is damaged, or the record is cut off"
        )
    if checksum != _checksum(payload):
        raise CorruptRecord("the content of a record does not match its checksum")
    doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


def _iter_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        ids, offsets = unpack(batch["ids"], TOKEN_ID)
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield doc_id, ids[start:end]


def _write_file(uri: str, name: str, documents: Iterator, file_bytes: int) -> dict:
    """Write documents until the file reaches ``file_bytes``, and return its statistics."""
    store, folder = open_store(uri)
    index, size, num_tokens = [], 0, 0
    with store.open_output_stream(
        f"{folder}/{name}.rec", buffer_size=_BUFFER_BYTES
    ) as file:
        for doc_id, ids in documents:
            frame = to_frame(doc_id, ids)
            file.write(frame)
            index.append((size, len(frame), num_tokens))
            size, num_tokens = size + len(frame), num_tokens + len(ids)
            if size >= file_bytes:
                break
    with store.open_output_stream(f"{folder}/{name}.idx") as file:
        file.write(np.array(index, _INDEX_ENTRY).tobytes())
    return {"name": name, "records": len(index), "tokens": num_tokens, "bytes": size}


def write_records(
    docs: DataFrame,
    output: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = 1 << 27,
) -> DataFrame:
    """Publish the documents' token ids to ``output`` in ``doc_id`` order and return the manifest.

    Files are ordered by ``task`` and ``part``, and roll over once they reach ``file_bytes``.

    Null or empty text produces a record containing only ``eos_id``; long text is never truncated.
    Null ids sort last, and rows with duplicate ids are all written, ordered by text hash. Empty
    input produces an empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    encode = make_batch_encoder(spark, tokenizer_path, eos_id)
    sorted_docs = select_id_and_text(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    with new_version(spark, output) as path:
        folder = Folder(spark, path)
        folder.create()
        uri = folder.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid4().hex[:12]
            documents = _iter_documents(encode(batches))
            for part, first_doc in enumerate(documents):
                name = f"tokens-{partition_id:06d}-{part:04d}-{attempt_id}"
                stats = _write_file(
                    uri, name, chain([first_doc], documents), file_bytes
                )
                yield pa.RecordBatch.from_pylist(
                    [{"task": partition_id, "part": part} | stats]
                )

        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{path}/manifest"
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _read_file(uri: str, file_info: dict, seed: int | None) -> Iterator[pa.RecordBatch]:
    store, folder = open_store(uri)
    with store.open_input_stream(f"{folder}/{file_info['name']}.idx") as file:
        index_bytes = file.read()
    if len(index_bytes) != file_info["records"] * _INDEX_ENTRY.itemsize:
        raise CorruptRecord(
            f"the index of {file_info['name']} does not match the manifest"
        )
    index = np.frombuffer(index_bytes, _INDEX_ENTRY)
    if seed is not None:
        index = np.random.default_rng(
            [seed, file_info["task"], file_info["part"]]
        ).permutation(index)
    with store.open_input_file(f"{folder}/{file_info['name']}.rec") as file:
        for chunk in np.split(
            index, run_starts(np.cumsum(index["size"]) // _BUFFER_BYTES)[1:]
        ):
            frames = (file.read_at(size, offset) for offset, size, _ in chunk.tolist())
            doc_ids, ids = zip(*map(from_frame, frames))
            lengths = np.array(list(map(len, ids)), np.int64)
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": chunk["tokens_before"].astype(np.int64) + file_info["start"],
                "n_tokens": lengths,
                "ids": pack(
                    np.concatenate(ids, dtype=TOKEN_ID), lengths_to_offsets(lengths)
                ),
            }
            yield pa.record_batch(columns)


def read_records(
    spark: SparkSession, output: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the latest records published to ``output`` as ``doc_id``, ``start`` (the global token
    offset), ``n_tokens`` and ``ids``. A corrupt record raises :class:`CorruptRecord`.

    With a ``shuffle_seed``, both the files and the records within each file (fetched by index)
    are read in seeded random order, so a new epoch needs no Spark shuffle of the token data.
    """
    path = current_path(spark, output)
    uri = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_info in batch.to_pylist():
                yield from _read_file(uri, file_info, shuffle_seed)

    # This unpartitioned window processes one row per file, not one per document.
    start = F.sum("tokens").over(Window.orderBy("task", "part")) - F.col("tokens")
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumn("start", start)
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    return (
        spread(manifest, sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )
