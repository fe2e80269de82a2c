"""Test best-fit packing against a reference implementation, and packed tokens against the input."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pytest

from basketwise.llm.jobs import packing_plan
from basketwise.llm.packing import BestFitPacker, pack_documents, packed_sequences
from basketwise.llm.tokens import unpack_token_ids
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, random_words, stored


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_packer_selects_best_fit_and_closes_fullest_bin(limit):
    rng, packer, free_space = Random(limit), BestFitPacker(100, limit), []
    for size in (rng.randint(1, 100) for _ in range(2000)):
        space = min((space for space in free_space if space >= size), default=100)
        if space < 100:
            free_space.remove(space)
        if space > size:
            free_space = [*sorted(free_space)[len(free_space) == limit :], space - size]
        assert packer.place(size)[1] == 100 - space


def test_closed_bin_is_not_reused():
    packer = BestFitPacker(10, 2)
    assert [packer.place(size) for size in (9, 6, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


def test_plan_covers_all_tokens_with_near_optimal_sequence_count(
    spark, medium_shop, plain_ids
):
    ids = {
        i: [*plain_ids(t), 0]
        for i, t in stored(medium_shop, "documents", "doc_id", "text")
    }
    piece_lengths = defaultdict(list)
    sequences = defaultdict(list)
    for piece in packing_plan(spark, medium_shop).orderBy("piece").collect():
        assert piece.start == sum(piece_lengths[piece.doc_id]) and piece.piece == len(
            piece_lengths[piece.doc_id]
        )
        assert piece.piece == 0 or piece.length == 2048
        token_ids = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(token_ids)
        piece_lengths[piece.doc_id].append(piece.length)
        sequences[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)
    assert {
        i: (sum(lengths), len(lengths)) for i, lengths in piece_lengths.items()
    } == {
        i: (len(token_ids), ceil(len(token_ids) / 2048)) for i, token_ids in ids.items()
    }
    assert all(
        sorted(s) == list(range(len(s))) and len(s) <= 2048 for s in sequences.values()
    )
    assert len(sequences) <= 1.01 * ceil(sum(map(len, ids.values())) / 2048)


def test_edge_case_documents_round_trip_through_packing(documents, bpe_path, plain_ids):
    docs_df = documents(EDGE_CASE_DOCUMENTS, "ids", "piece", "stream", "offset")
    packed_df = pack_documents(
        docs_df, bpe_path, capacity=64, open_bins=2, docs_per_stream=4
    )
    unpacked = Counter()
    for row in (
        packed_sequences(packed_df).withColumn("ids", unpack_token_ids("ids")).collect()
    ):
        assert len(row.ids) <= 64
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            unpacked[doc_id, tuple(row.ids[start:end])] += 1
    expected = [(doc_id, (*plain_ids(text), 0)) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert unpacked == Counter(
        (doc_id, ids[max(end - 64, 0) : end])
        for doc_id, ids in expected
        for end in range(len(ids), 0, -64)
    )


def test_tie_breaking_is_independent_of_partitioning(documents, bpe_path):
    rng = Random(0)
    docs = [(n, " ".join(random_words(rng, rng.randint(1, 5), 9))) for n in range(200)]
    baseline, repartitioned = (
        rows(
            pack_documents(
                docs_df, bpe_path, capacity=16, docs_per_stream=50, look_ahead=8
            )
        )
        for docs_df in (documents(docs), documents(docs[::-1]).repartition(5))
    )
    assert baseline == repartitioned


def test_empty_input_produces_no_sequences(documents, bpe_path):
    assert packed_sequences(pack_documents(documents([]), bpe_path)).isEmpty()
