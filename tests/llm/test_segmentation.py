"""Test segmentation sampling against exhaustive enumeration, and SentencePiece round trips."""

from collections import Counter, defaultdict
from itertools import permutations
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketwise.llm.jobs import SENTENCEPIECE, sampled_segmentations
from basketwise.llm.lattice import Vocabulary
from basketwise.llm.segmentation import (
    decode_pieces,
    encode_pieces,
    sample_batch,
    sample_segmentations,
)
from basketwise.llm.tokens import unpack_token_ids, resolve_tokenizer_path
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, stored

PIECES = {
    b" ": -1.0,
    b"a": -1.2,
    b"b": -0.7,
    b"ab": -1.5,
    b" a": -2.5,
    b" ab": -2.0,
    b"7": -3.0,
}
TEXT = "ab7 ab"
TRIALS = 20_000


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(SENTENCEPIECE)


def draw(num_samples, num_trials):
    pieces = [*PIECES, *(bytes([byte]) for byte in range(256))]
    weights = np.array([*PIECES.values(), *[-9.0] * 256])
    vocabulary = Vocabulary(pieces, weights, list(range(len(PIECES), len(pieces))))
    batch = pa.record_batch(
        {
            "doc_id": range(num_trials),
            "text": [TEXT] * num_trials,
            "seed": range(num_trials),
        }
    )
    samples_by_doc = defaultdict(list)
    for row in sample_batch(vocabulary, batch, num_samples).to_pylist():
        path = tuple(pieces[i] for i in np.frombuffer(row["ids"], "<u4"))
        samples_by_doc[row["doc_id"]].append(
            (path, row["log_prob"], row["log_inclusion"])
        )
    return list(samples_by_doc.values())


@pytest.fixture(scope="module")
def chances():
    def enumerate_paths(suffix):
        if not suffix:
            return [()]
        return [
            (p, *tail)
            for p in PIECES
            if suffix.startswith(p)
            for tail in enumerate_paths(suffix[len(p) :])
        ]

    weights = {
        path: exp(sum(map(PIECES.get, path)))
        for path in enumerate_paths(f" {TEXT}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


@pytest.fixture(scope="module")
def triples():
    return draw(3, TRIALS)


def test_oversized_sample_includes_each_segmentation_once_with_probability_one(chances):
    for samples in draw(20, 30):
        assert sorted(path for path, *_ in samples) == sorted(chances)
        assert all(
            exp(log_prob) == pytest.approx(chances[path])
            for path, log_prob, _ in samples
        )
        assert all(log_inclusion == 0 for *_, log_inclusion in samples)


@pytest.mark.parametrize("places", [(0, 1), (1, 2), (0, 2)])
def test_distribution_matches_sampling_without_replacement(chances, triples, places):
    expected = Counter()
    for paths in permutations(chances, 3):
        a, b, c = map(chances.get, paths)
        expected[tuple(paths[p] for p in places)] += (
            TRIALS * a * b / (1 - a) * c / (1 - a - b)
        )
    observed = Counter(tuple(samples[p][0] for p in places) for samples in triples)
    assert set(observed) <= set(expected)
    chi_square = sum(
        (observed[pair] - count) ** 2 / count for pair, count in expected.items()
    )
    assert chi_square < len(expected) + 4 * (2 * len(expected)) ** 0.5


def test_inclusion_weights_are_unbiased(chances, triples):
    estimate = (
        sum(len(path) * exp(p - q) for samples in triples for path, p, q in samples)
        / TRIALS
    )
    assert estimate == pytest.approx(
        sum(len(path) * p for path, p in chances.items()), rel=0.02
    )


def test_sampled_segmentations_decode_with_sentencepiece(spark, small_shop, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    texts = dict(stored(small_shop, "documents", "doc_id", "text"))
    result = (
        sampled_segmentations(spark, small_shop)
        .withColumn("ids", unpack_token_ids("ids"))
        .collect()
    )
    assert all(
        row.round_trip and model.decode(row.ids) == texts[row.doc_id] for row in result
    )
    assert (
        len({(row.doc_id, *row.ids) for row in result})
        == len(result)
        > 2.9 * len(texts)
    )


def test_edge_case_documents_round_trip_regardless_of_order_and_partitioning(
    documents, model_path
):
    docs = [*EDGE_CASE_DOCUMENTS, (7, "▁ <s> <0x41> \0")]
    docs_df = documents(docs, "seed", "ids", "sample")
    sampled_df = sample_segmentations(docs_df, model_path)
    assert rows(sampled_df) == rows(
        sample_segmentations(documents(docs[::-1]).coalesce(1), model_path)
    )
    assert rows(sampled_df) != rows(sample_segmentations(docs_df, model_path, seed=1))
    decoded = rows(sampled_df, "doc_id", decode_pieces("ids", model_path))
    assert set(decoded) == {(doc_id, text or "") for doc_id, text in docs}
    assert rows(sampled_df.filter("doc_id = 1")) == [(1, 0, 0, 0.0, 0.0, True, b"")]
    assert sample_segmentations(documents([(1, None)]), model_path).count() == 1
    assert sample_segmentations(documents([]), model_path).isEmpty()


def test_deterministic_encoding_matches_sentencepiece(documents, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    ids_col = encode_pieces("text", model_path)
    result_df = documents(EDGE_CASE_DOCUMENTS).select(
        unpack_token_ids(ids_col), decode_pieces(ids_col, model_path)
    )
    assert list(map(tuple, result_df.collect())) == [
        (model.encode(text or ""), text or "") for _, text in EDGE_CASE_DOCUMENTS
    ]


def test_decoding_tolerates_control_ids_and_invalid_utf8(spark, model_path):
    ids = np.array([1, 3 + 0x41, 3 + 0xFF, 99_999, 2], "<u4").tobytes()
    assert (
        spark.range(1).select(decode_pieces(F.lit(ids), model_path)).first()[0] == "A�"
    )
