"""Segmentation lattice for a batch of texts, with Gumbel top-k sampling.

Perturbing each segmentation's log-probability with Gumbel noise and taking the top k samples k
segmentations without replacement. Noise is generated top-down (Maddison et al., 2014; Kool et al.,
2019): a set of segmentations is scored by its maximum perturbed value, one subset inherits that
score, and the others sample from a Gumbel truncated at it. A* on these scores, using the exact mass
of all completions as its heuristic, never backtracks: the best open node leads directly to a result.
"""

from heapq import heappop, heappush
from itertools import count, pairwise
from math import exp, expm1, inf, log, log1p
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from basketwise.llm.batches import split_at_byte_pairs, mix64, run_starts, unpack

_END = -1
# UTF-8 character length, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])
# Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class Vocabulary:
    """The byte sequence and log-weight of each token id, plus the 256 byte-fallback ids.

    Byte fallback is used only for characters that have no piece in the vocabulary.
    """

    def __init__(
        self, piece_bytes: list[bytes], weights: np.ndarray, byte_ids: list[int]
    ):
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.weights = weights
        self.lengths = np.array(list(map(len, piece_bytes)))
        self.byte_ids = np.array(byte_ids)
        self.cuts = np.ones((256, 256), bool)
        self.cuts[:, _CHARACTER_BYTES == 0] = False
        # Trie: the key node * 256 + byte maps to a child node, numbered in insertion order.
        transitions, piece_by_node = {}, {}
        for piece in sorted(set(range(len(piece_bytes))) - set(byte_ids)):
            node = 0
            for byte in piece_bytes[piece]:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_by_node[node] = piece
            for pair in pairwise(piece_bytes[piece]):
                self.cuts[pair] = False
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._pieces = np.array(
            [-1, *(piece_by_node.get(node, -1) for node in transitions.values())]
        )

    def matches(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and piece id of every match that fits in the ``remaining`` bytes."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        positions = []
        pieces = []
        needs_fallback = np.ones(len(data), bool)
        char_lengths = _CHARACTER_BYTES[data]
        for length in count(1):
            nodes = self._steps.get_indexer(nodes << 8 | data[length - 1 :][starts]) + 1
            matched = np.flatnonzero((piece_ids := self._pieces[nodes]) >= 0)
            positions.append(starts[matched])
            pieces.append(piece_ids[matched])
            needs_fallback[positions[-1][char_lengths[positions[-1]] == length]] = False
            active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]
        positions.append(np.flatnonzero(needs_fallback))
        pieces.append(self.byte_ids[data[needs_fallback]])
        return np.concatenate(positions), np.concatenate(pieces)


class SampledPath(NamedTuple):
    """One sampled path through all texts: its ``edges`` and their starting byte offsets."""

    edges: np.ndarray
    places: np.ndarray


class Sample(NamedTuple):
    edges: np.ndarray
    log_prob: float
    log_inclusion: float


def _sample_truncated_gumbel(
    rng: Random, location: float, upper_bound: float = inf
) -> float:
    """Sample from a Gumbel distribution truncated at ``upper_bound``."""
    untruncated = location - log(rng.expovariate() or 1e-300)
    return min(untruncated, upper_bound) - log1p(exp(-abs(untruncated - upper_bound)))


def _log_inclusion(margin: float) -> float:
    """Return the log-probability that a Gumbel sample exceeds its location minus ``margin``."""
    return margin if margin < -30 else log(-expm1(-exp(min(margin, 30))))


class Lattice:
    """A lattice over deduplicated words, split at boundaries that no piece can cross.

    Each node is a byte position in a word. Each edge has a ``piece``, a ``target`` node and a
    ``log_prob``, the log-probability of taking that edge from its source node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        data, self.bounds = unpack(texts)
        words, self._word_bounds = split_at_byte_pairs(
            data, self.bounds, vocabulary.cuts
        )
        word_bytes, offsets = unpack(words.dictionary)
        self._entries = offsets[words.indices.to_numpy()]
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_bytes)
        )

        # Sort edges by source node (closest to the word's end first), then by descending length.
        nodes = np.sort(remaining << 32 | np.arange(len(remaining))) & 0xFFFFFFFF
        ranks = np.empty_like(nodes)
        ranks[nodes] = np.arange(len(nodes))
        positions, pieces = vocabulary.matches(word_bytes, remaining)
        length_keys = 255 - np.minimum(vocabulary.lengths, 255) << 24
        keys = np.sort(ranks[positions] << 32 | length_keys[pieces] | pieces)
        self.piece = (keys & 0xFFFFFF).astype(np.uint32)
        self._source = (keys >> 32).astype(np.int32)
        self._length = vocabulary.lengths.astype(np.int32)[self.piece]
        positions = nodes[self._source]
        next_nodes = ranks.take(positions + self._length, mode="clip")
        self._target = np.where(remaining[positions] > self._length, next_nodes, _END)
        self._entries = ranks[self._entries]
        self._first = np.append(run_starts(self._source), len(keys))
        self._weigh(
            vocabulary.weights[self.piece],
            np.append(run_starts(remaining[nodes]), len(nodes)),
        )

    def _weigh(self, weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Normalize edge weights with a backward pass, one level per distance from the word's end."""
        log_mass = np.zeros(len(self._first))
        for low, high in pairwise(level_offsets.tolist()):
            edges = slice(self._first[low], self._first[high])
            starts = self._first[low:high] - edges.start
            sources = self._source[edges] - low
            weights[edges] += log_mass[self._target[edges]]
            max_weights = np.maximum.reduceat(weights[edges], starts)
            sum_exp = np.bincount(
                sources, np.exp(weights[edges] - max_weights[sources])
            )
            log_mass[low:high] = max_weights + np.log(sum_exp)
            weights[edges] -= log_mass[low:high][sources]
        self.log_prob = weights
        # Compute cumulative probabilities per node so rounding does not depend on other texts.
        self._running = np.exp(weights).astype(np.float32)
        self._running[self._first[1:] - 1] = inf
        edges = self._first[:-1]
        while len(edges := edges[self._running[edges] < inf] + 1):
            self._running[edges] += self._running[edges - 1]

    def dive(self, seeds: np.ndarray) -> SampledPath:
        """Sample a path through every text in one vectorized pass, using one seed per text."""
        starts = self._word_bounds[:-1]
        words_per_text = np.diff(self._word_bounds.searchsorted(self.bounds))
        base_seeds = np.repeat(seeds - self.bounds[:-1].view(np.uint64), words_per_text)
        states = mix64(base_seeds + starts.view(np.uint64))
        sampled_edges = np.full(self.bounds[-1], -1, np.int32)
        nodes = self._entries
        while len(nodes):
            states = states * _MULTIPLIER + _INCREMENT
            draws = (states >> np.uint64(40)).view(np.int64).astype(np.float32) / (
                1 << 24
            )
            edges = self._first[nodes]
            pending = np.flatnonzero(draws >= self._running[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._running[edges[pending]]]
            sampled_edges[starts] = edges
            active = np.flatnonzero((nodes := self._target[edges]) != _END)
            starts = starts[active] + self._length[edges[active]]
            nodes, states = nodes[active], states[active]
        positions = np.flatnonzero(sampled_edges >= 0)
        return SampledPath(sampled_edges[positions], positions)

    def _edges_at(self, node: int) -> list[tuple[int, float]]:
        start, end = self._first[node : node + 2].tolist()
        return list(enumerate(self.log_prob[start:end].tolist(), start))

    def _complete(
        self, text_index: int, prefix: list[int], rollout: SampledPath, rng: Random
    ) -> np.ndarray:
        """Sample the rest of the last word in ``prefix``, then continue along an unused rollout."""
        while prefix and (node := self._target[prefix[-1]]) != _END:
            prefix.append(
                max(
                    self._edges_at(node),
                    key=lambda edge: _sample_truncated_gumbel(rng, edge[1]),
                )[0]
            )
        resume_offset = self.bounds[text_index] + sum(map(self._length.item, prefix))
        start, end = rollout.places.searchsorted(
            [resume_offset, self.bounds[text_index + 1]]
        )
        return np.concatenate([np.array(prefix, np.int64), rollout.edges[start:end]])

    def top_samples(
        self, text_index: int, rollouts: list[SampledPath], rng: Random
    ) -> list[Sample]:
        """Sample ``len(rollouts)`` distinct segmentations of a text, or all if there are fewer.

        Each heap entry represents the paths that share their first ``depth`` edges with a result
        and then take ``branch_edge`` or, if that is None, diverge at any subsequent node.
        """
        results, heap, tiebreaker = [], [], count()

        def push(
            score: float,
            result_index: int | None,
            depth: int,
            prefix_logp: float,
            branch_edge: int | None,
        ):
            heappush(
                heap,
                (
                    -score,
                    next(tiebreaker),
                    result_index,
                    depth,
                    prefix_logp,
                    branch_edge,
                ),
            )

        def remaining_log_mass(result_index: int, prefix_logp: float) -> float | None:
            """Return the log-mass of a prefix excluding the given result, or None if exhausted."""
            suffix_logp = results[result_index][1] - prefix_logp
            return (
                prefix_logp + log(-expm1(suffix_logp)) if suffix_logp < -1e-12 else None
            )

        push(_sample_truncated_gumbel(rng, 0.0), None, 0, 0.0, None)
        while heap and len(results) < len(rollouts):
            neg_score, _, result_index, depth, prefix_logp, branch_edge = heappop(heap)
            if result_index is None or branch_edge is not None:
                prefix = (
                    []
                    if result_index is None
                    else [*results[result_index][0][:depth].tolist(), branch_edge]
                )
                depth = len(prefix)
                path = self._complete(text_index, prefix, rollouts[len(results)], rng)
                results.append((path, float(self.log_prob[path].sum())))
                if (log_mass := remaining_log_mass(-1, prefix_logp)) is not None:
                    push(
                        _sample_truncated_gumbel(rng, log_mass, -neg_score),
                        len(results) - 1,
                        depth,
                        prefix_logp,
                        None,
                    )
                continue
            path_edge = results[result_index][0].item(depth)
            children = []
            for edge, log_prob in self._edges_at(self._source[path_edge]):
                if edge != path_edge:
                    children.append(
                        (prefix_logp + log_prob, depth, prefix_logp + log_prob, edge)
                    )
                elif (
                    log_mass := remaining_log_mass(result_index, prefix_logp + log_prob)
                ) is not None:
                    children.append((log_mass, depth + 1, prefix_logp + log_prob, None))
            best_child = max(
                children,
                key=lambda child: _sample_truncated_gumbel(rng, child[0]),
                default=None,
            )
            for child in children:
                score = (
                    -neg_score
                    if child is best_child
                    else _sample_truncated_gumbel(rng, child[0], -neg_score)
                )
                push(score, result_index, *child[1:])

        threshold = -heap[0][0] if heap else -inf
        return [
            Sample(path, logp, _log_inclusion(logp - threshold))
            for path, logp in results
        ]
