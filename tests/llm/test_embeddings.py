"""Tests for the quantized index against brute-force pairwise cosine similarity."""

from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa

from basketwise.llm import embeddings
from basketwise.llm.embeddings import find_near_duplicate_vectors
from basketwise.llm.jobs import embedding_duplicates
from basketwise.llm.quantizer import fit_quantizer
from tests.compare import rows
from tests.llm.texts import reference_connected_components, stored


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}
    return spark.createDataFrame(pa.table(columns))


def brute_force_clusters(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]


def test_approximate_distances_are_within_quantization_error():
    vectors = unit(np.random.default_rng(0).normal(size=(2000, 32)))
    quantizer = fit_quantizer(vectors, 16, 0.9, 0.98)
    centroid_dists = np.linalg.norm(
        vectors[:, None] - quantizer.centroids(np.arange(16)), axis=2
    )
    assert (
        quantizer.nearest_lists(vectors, 5) == centroid_dists.argsort()[:, :5]
    ).mean() > 0.999
    members = vectors[centroid_dists.argmin(axis=1) == 3]
    codes, errors = quantizer.encode(members, np.full(len(members), 3))
    exact_dists = np.linalg.norm(members[:, None] - vectors[:200], axis=2)
    assert (
        np.abs(quantizer.distances(vectors[:200], 3, codes) - exact_dists)
        <= errors[:, None] + 1e-3
    ).all()
    assert errors.mean() < 0.35 and 1 < quantizer.probes < 16


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:1000], 0.9001),
            rotate_vectors(rng, base[2000:], 0.8999),
        ]
    )
    actual_rows = rows(find_near_duplicate_vectors(table(spark, vectors), list_rows=32))
    exact_rows = brute_force_clusters(vectors)
    assert all(
        actual[1] <= exact[1]
        for actual, exact in zip(actual_rows, exact_rows, strict=True)
    )
    assert (
        sum(row[1] for row in actual_rows)
        >= 0.95 * sum(row[1] for row in exact_rows)
        > 0
    )


def test_dense_cluster_spanning_many_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_STRIP_ROWS", 64)
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(400, 20)))
    cluster = rotate_vectors(rng, base[[0] * 300], 0.99)
    chain = [base[1:2]]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack([base, cluster, cluster[[0] * 50], 3 * base[:5], *chain])
    )
    assert rows(
        find_near_duplicate_vectors(table(spark, vectors), recall=1.0)
    ) == brute_force_clusters(vectors)


def test_few_unmatched_vectors_reach_exact_reranking(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base, rotate_vectors(rng, base[:50], 0.900001)])
    candidate_ids = []
    original_rerank = embeddings._reranked

    def rerank_spy(candidates_df, *args):
        candidate_ids.extend(rows(candidates_df.select("id")))
        return original_rerank(candidates_df, *args)

    monkeypatch.setattr(embeddings, "_reranked", rerank_spy)
    assert rows(
        find_near_duplicate_vectors(table(spark, vectors), recall=1.0)
    ) == brute_force_clusters(vectors)
    assert 100 <= len(candidate_ids) < 200


def test_merges_matches_of_vectors_with_same_id(spark):
    data = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.1]),
        (1, [0.0, 1.0]),
        (2, [1.0, 0.05]),
        (3, [0.1, 1.0]),
    ]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    assert rows(find_near_duplicate_vectors(vectors)) == [
        *[(1, 3, 1, True)] * 3,
        (2, 2, 1, False),
        (3, 1, 1, False),
    ]


def test_sample_data_matches_brute_force(spark, small_shop):
    vectors = np.array(
        [v for _, v in sorted(stored(small_shop, "embeddings", "vec_id", "embedding"))]
    )
    assert rows(embedding_duplicates(spark, small_shop)) == brute_force_clusters(
        vectors
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    matched = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
        (12, [1e-310, 0.0]),
        (12, [1e-310, 0.0]),
    ]
    unmatched = [(13, [1.0, 0.0, 0.0]), (14, [-1.0, 0.0]), (None, [1.0, 0.0])]
    data = [
        (*row, "clash", "clash") for row in [*enumerate(invalid), *matched, *unmatched]
    ]
    vectors = spark.createDataFrame(
        data, "vec_id long, embedding array<double>, id string, kept string"
    )
    assert rows(find_near_duplicate_vectors(vectors)) == [
        *((i, 0, i, True) for i in [None, *range(len(invalid))]),
        *((i, 3, 10, i == 10) for i, _ in matched),
        *((i, 0, i, True) for i in (13, 14)),
    ]
    assert find_near_duplicate_vectors(vectors.limit(0)).isEmpty()
