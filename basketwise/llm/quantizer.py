"""An inverted file index with product-quantized residuals (IVF-PQ), as arrays for use in tasks.

The lists form an inverted multi-index (Babenko and Lempitsky, 2012): each half of a vector has
its own ``k`` centroids, and each list corresponds to a pair of them. A small codebook fitted on
a bounded sample can therefore address millions of lists.
"""

from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUBSPACE_WIDTH = 4

_CODEWORDS = 256
_CODEBOOK_ROWS = 8192
_ROWS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 2000
_BLOCK_ROWS = 1024


def normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision and zero-pad them to ``width``."""
    rows = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    rows[value_mask] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def to_bytes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize unit vectors to int8 and return them with their L2 reconstruction errors."""
    quantized = np.rint(
        127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return quantized, np.linalg.norm(from_bytes(quantized) - vectors, axis=1).astype(
        np.float32
    )


def from_bytes(quantized: np.ndarray) -> np.ndarray:
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True)


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    scores = points @ (-2 * centroids.T)
    scores += (centroids**2).sum(axis=1)
    return scores


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
    return np.concatenate(
        [
            _shifted_squared_distances(block, centroids).argmin(axis=1)
            for block in blocks
        ]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = np.ascontiguousarray(points, np.float32)
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    subvectors = vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    return np.ascontiguousarray(subvectors, np.float32)


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ parameters: coarse centroids for the two vector ``halves``, ``codebooks`` for the
    residual subspaces, and ``probes``, the number of lists searched per vector."""

    halves: np.ndarray
    codebooks: np.ndarray | None = None
    probes: int = 1

    @property
    def width(self) -> int:
        return 2 * self.halves.shape[2]

    @property
    def lists(self) -> int:
        return self.halves.shape[1] ** 2

    def centroids(self, list_ids: np.ndarray) -> np.ndarray:
        first, second = np.divmod(list_ids, self.halves.shape[1])
        return np.hstack([self.halves[0][first], self.halves[1][second]])

    def nearest_lists(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ids of the ``top_k`` nearest lists for each vector, nearest first."""
        num_centroids = self.halves.shape[1]
        scores = [
            _shifted_squared_distances(*pair)
            for pair in zip(np.hsplit(vectors, 2), self.halves)
        ]
        rankings = [
            np.argsort(half, axis=1, kind="stable")[:, :top_k] for half in scores
        ]
        # A pair of the i-th and j-th nearest centroids has a rank of at least i * j.
        ranks = np.arange(1, min(top_k, num_centroids) + 1)
        pairs = np.nonzero(np.outer(ranks, ranks) <= top_k)
        first, second = (
            ranking[:, indices] for ranking, indices in zip(rankings, pairs)
        )
        pair_scores = np.take_along_axis(scores[0], first, 1) + np.take_along_axis(
            scores[1], second, 1
        )
        nearest = np.argsort(pair_scores, axis=1, kind="stable")[:, :top_k]
        return np.take_along_axis(first * num_centroids + second, nearest, 1)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and L2 reconstruction error."""
        residuals = _split_subspaces(vectors - self.centroids(list_ids))
        codes = np.array(
            [_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(self.codebooks, codes[:, :, None], 1)
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return distances from a list's encoded vectors to each query, one lookup per subspace."""
        residuals = queries - self.centroids(np.array([list_id]))
        squared_distances = np.tile(
            (residuals**2).sum(axis=1).astype(np.float32), (len(codes), 1)
        )
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = np.ascontiguousarray(
                _shifted_squared_distances(subvectors, codebook).T
            )
            squared_distances += lookup_table[subspace_codes]
        return np.sqrt(np.maximum(squared_distances, 0))


def _estimate_probe_count(
    coarse: Quantizer,
    sample: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed to reach ``recall`` for pairs with similarity exactly ``cosine``.

    Pairs are generated by rotating sample vectors by that angle, in directions drawn from the
    sample. A pair is found if either vector probes the other's list; closer pairs have higher recall.
    """
    anchors, ends, starts = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = ends - starts + rng.normal(scale=1e-4, size=anchors.shape)
    tangents -= anchors * (anchors * tangents).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    rotated = cosine * anchors + sqrt(1 - cosine**2) * tangents
    num_probes = 1
    while num_probes < coarse.lists:
        num_probes = min(4 * num_probes, coarse.lists)
        anchor_lists, rotated_lists = (
            coarse.nearest_lists(vectors, num_probes) for vectors in (anchors, rotated)
        )
        hits = (anchor_lists == rotated_lists[:, :1]) | (
            rotated_lists == anchor_lists[:, :1]
        )
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return int(meets_recall.argmax()) + 1
    return num_probes


def fit_quantizer(
    sample: np.ndarray, num_lists: int, cosine: float, recall: float
) -> Quantizer:
    """Fit a quantizer on unit vectors with about ``num_lists`` lists, capped by the sample size."""
    rng = np.random.default_rng(0)
    num_centroids = min(ceil(sqrt(num_lists)), ceil(len(sample) / _ROWS_PER_CENTROID))
    coarse = Quantizer(
        np.array([_k_means(half, num_centroids, rng) for half in np.hsplit(sample, 2)])
    )
    train_vectors = sample[rng.permutation(len(sample))[:_CODEBOOK_ROWS]]
    blocks = np.split(
        train_vectors, range(_BLOCK_ROWS, len(train_vectors), _BLOCK_ROWS)
    )
    list_ids = np.concatenate(
        [coarse.nearest_lists(block, 1)[:, 0] for block in blocks]
    )
    residuals = _split_subspaces(train_vectors - coarse.centroids(list_ids))
    return replace(
        coarse,
        codebooks=np.array(
            [_k_means(subvectors, _CODEWORDS, rng) for subvectors in residuals]
        ),
        probes=_estimate_probe_count(coarse, sample, cosine, recall, rng),
    )
