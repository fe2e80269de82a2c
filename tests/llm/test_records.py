"""Test binary token records: round trips, on-disk layout, shuffled reads and corruption checks."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from basketwise.llm.jobs import token_record_export
from basketwise.llm.records import (
    CorruptRecord,
    from_frame,
    read_records,
    to_frame,
    write_records,
)
from basketwise.llm.tokens import unpack_token_ids
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, stored


def test_frame_matches_documented_layout():
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    payload = struct.pack("<qBB2H", -5, 1, 2, 7, 65535)
    length = struct.pack("<Q", 14)
    assert to_frame(-5, np.array([7, 65535])) == length + masked_crc32(
        length
    ) + payload + masked_crc32(payload)


def test_uint32_token_ids_round_trip():
    doc_id, ids = from_frame(to_frame(None, np.array([65536, 2**32 - 1])))
    assert (doc_id, ids.tolist()) == (None, [65536, 2**32 - 1])


def test_detects_bit_flip_and_truncation_at_every_offset():
    frame = to_frame(1, np.arange(5))
    for offset in range(len(frame)):
        # Flip one bit to simulate corruption.
        flipped = frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        for corrupt_frame in (frame[:offset], flipped):
            with pytest.raises(CorruptRecord):
                from_frame(corrupt_frame)


def test_export_is_ordered_by_doc_id(session_with, medium_shop, plain_ids):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = sorted(stored(medium_shop, "documents", "doc_id", "text"))
    token_arrays = [np.array([*plain_ids(text), 2], "<u4") for _, text in docs]
    starts = accumulate(map(len, token_arrays), initial=0)
    assert rows(token_record_export(spark, medium_shop)) == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), start, token_ids in zip(docs, starts, token_arrays)
    ]


def test_edge_case_documents_round_trip_across_files(
    spark, documents, bpe_path, plain_ids, tmp_path
):
    output_dir = str(tmp_path / "with blank é")
    manifest_df = write_records(
        documents(EDGE_CASE_DOCUMENTS, "ids", "start"), output_dir, bpe_path, 2, 60
    )
    assert manifest_df.count() > 3
    records_df = (
        read_records(spark, output_dir)
        .orderBy("start")
        .select("doc_id", unpack_token_ids("ids"))
    )
    sorted_docs = sorted(EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is None, row[0]))
    assert list(map(tuple, records_df.collect())) == [
        (i, [*plain_ids(t), 2]) for i, t in sorted_docs
    ]


def test_shuffled_reads_are_seeded_permutations(spark, documents, bpe_path, tmp_path):
    write_records(
        documents([(n, f"text {n}") for n in range(60)]), str(tmp_path), bpe_path, 2
    )
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(tmp_path), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert unshuffled != shuffled == same_seed != other_seed
    assert sorted(shuffled) == sorted(other_seed) == unshuffled


def test_read_ignores_orphan_files_and_raises_on_corruption(
    spark, documents, bpe_path, tmp_path
):
    write_records(documents([(1, "one"), (2, "two")]), str(tmp_path), bpe_path, 2)
    (record_file,) = tmp_path.glob("v*/*.rec")
    record_file.with_name("tokens-000000-0000-lost.rec").write_bytes(
        record_file.read_bytes()[:20]
    )
    assert rows(read_records(spark, str(tmp_path)), "doc_id") == [(1,), (2,)]
    record_file.write_bytes(record_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecord"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_overwrites_existing_records(spark, documents, bpe_path, tmp_path):
    write_records(documents([(1, "one")]), str(tmp_path), bpe_path, 2)
    assert write_records(documents([]), str(tmp_path), bpe_path, 2).isEmpty()
    assert read_records(spark, str(tmp_path)).isEmpty()
