"""Model scoring for Arrow batches of feature rows or candidate lists. Runs on executors."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_GRID_CELLS = 1 << 21


class Forest:
    """A tree ensemble stored in flat arrays.

    The split thresholds divide the feature space into a grid with a constant prediction per cell.
    Trees that use the same features share a grid over those features. If no grid exceeds
    ``max_cells``, scoring takes one lookup per grid; otherwise it falls back to tree traversal.
    """

    def __init__(
        self, trees: pa.Table, num_features: int, max_cells: int = MAX_GRID_CELLS
    ):
        def flatten_column(name: str) -> np.ndarray:
            return pc.list_flatten(trees[name]).to_numpy()

        sizes = pc.list_value_length(trees["leaf_value"]).to_numpy()
        self.roots = np.cumsum(sizes) - sizes
        self.feature = flatten_column("split_feature") - 1
        self.threshold = flatten_column("split_value")
        self.left = flatten_column("left_child") + self.roots.repeat(sizes)
        self.right = flatten_column("right_child") + self.roots.repeat(sizes)
        self.value = flatten_column("leaf_value")
        self.unit = 2.0 ** (
            math.frexp(np.abs(self.value[self.feature < 0]).sum() + 1)[1] - 62
        )
        feature_masks = np.zeros(len(sizes), np.int64)
        np.bitwise_or.at(
            feature_masks, np.arange(len(sizes)).repeat(sizes), 1 << self.feature + 1
        )

        def get_bin_edges(trees: np.ndarray) -> list[np.ndarray]:
            node_mask = trees.repeat(sizes)
            return [
                np.unique(self.threshold[node_mask & (self.feature == f)])
                for f in range(num_features)
            ]

        self.grids = None
        for groups in (
            [feature_masks > 0],
            [feature_masks == m for m in np.unique(feature_masks)],
        ):
            layouts = [(self.roots[trees], get_bin_edges(trees)) for trees in groups]
            if all(
                math.prod(len(e) + 1 for e in edges) <= max_cells
                for _, edges in layouts
            ):
                self.grids = [
                    (edges, self._margin_grid(roots, edges)) for roots, edges in layouts
                ]
                break

    def probabilities(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the predicted probability for each row, given one array per feature."""
        if self.grids:
            margins = sum(
                grid[
                    tuple(
                        e.searchsorted(v, side="right") for e, v in zip(edges, features)
                    )
                ]
                for edges, grid in self.grids
            )
            return _sigmoid(margins * self.unit)
        unique_rows, inverse = np.unique(
            np.column_stack(features), axis=0, return_inverse=True
        )
        return _sigmoid(self._walk(unique_rows))[inverse]

    def _walk(self, rows: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            while len(active := np.flatnonzero(self.feature[node] >= 0)):
                current = node[active]
                goes_left = (
                    rows[active, self.feature[current]] < self.threshold[current]
                )
                node[active] = np.where(
                    goes_left, self.left[current], self.right[current]
                )
            margins += self.value[node]
        return margins

    def _margin_grid(self, node: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
        """Build the margin lookup grid for the trees rooted at ``node``.

        Each leaf covers a hyperrectangle of cells, filled by marking its corners in a difference
        array and taking prefix sums along each axis. Fixed-point arithmetic keeps the sums exact,
        so cells that share the same leaves get identical margins.
        """
        shape = np.array([len(edges) + 1 for edges in bin_edges])
        grid = np.zeros(shape + 1, dtype=np.int64)
        low = np.zeros((len(node), len(shape)), dtype=np.intp)
        high = low + shape
        while len(node):
            is_leaf = self.feature[node] < 0
            quantized_values = np.rint(self.value[node[is_leaf]] / self.unit).astype(
                np.int64
            )
            for corner in product((0, 1), repeat=len(shape)):
                coords = np.where(corner, high[is_leaf], low[is_leaf])
                np.add.at(grid, tuple(coords.T), (-1) ** sum(corner) * quantized_values)
            node, low, high = node[~is_leaf], low[~is_leaf], high[~is_leaf]
            is_split_axis = self.feature[node, None] == np.arange(len(shape))
            split_bins = [
                edges.searchsorted(self.threshold[node]) + 1 for edges in bin_edges
            ]
            boundary = np.column_stack(split_bins).clip(low, high)
            low = np.concatenate([low, np.where(is_split_axis, boundary, low)])
            high = np.concatenate([np.where(is_split_axis, boundary, high), high])
            node = np.concatenate([self.left[node], self.right[node]])
        for axis in range(len(shape)):
            grid = grid.cumsum(axis=axis)
        return grid


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


class ItemCodes:
    """Dictionary-encoded item attributes, looked up by ``item_id`` or another ``key`` column."""

    def __init__(self, items: pa.Table, key: str, attributes: Sequence[str]):
        self.ids = items["item_id"].combine_chunks()
        key_columns = [items[column].to_pylist() for column in {"item_id", key}]
        self.rows = {
            value: row for column in key_columns for row, value in enumerate(column)
        }
        encoded = [
            items[name].combine_chunks().dictionary_encode() for name in attributes
        ]
        # Encode nulls as -1, and append a -1 sentinel for lookups of unknown items.
        self.codes = [
            np.append(column.indices.fill_null(-1).to_numpy(), -1) for column in encoded
        ]

    def describe(self, keys: pa.Array) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
        """Return the distinct item ids, each key's index into them, and its attribute codes."""
        encoded = keys.dictionary_encode()
        rows = np.array(
            [self.rows.get(key, -1) for key in encoded.dictionary.to_pylist()], np.intp
        )
        matched_ids = self.ids.take(pa.array(rows, mask=rows < 0))
        indices = encoded.indices.to_numpy()
        ids = pc.coalesce(matched_ids, encoded.dictionary.cast(matched_ids.type))
        return ids, indices, [codes[rows][indices] for codes in self.codes]


def rank_candidate_batch(
    batch: pa.RecordBatch,
    items: ItemCodes,
    forest: Forest,
    bonuses: Mapping[str, float],
    k: int,
    unbought_only: bool,
) -> pa.RecordBatch:
    """Score each customer's candidates and return the top ``k``.

    ``offers`` holds one candidate list per source in ``bonuses``. Features are purchase counts
    computed from the customer's ``basket``.
    """
    candidates = batch["offers"].flatten()
    basket = batch["basket"].flatten()
    customer, source = np.divmod(_parent_indices(candidates), len(bonuses))
    buyer = _parent_indices(batch["basket"])
    counts = basket.field("purchase_count").to_numpy()
    ids, item_idx, codes = items.describe(candidates.flatten())
    bought_ids, bought_idx, bought_codes = items.describe(basket.field("item_id"))

    def count_purchases(
        basket_codes: np.ndarray, candidate_codes: np.ndarray
    ) -> np.ndarray:
        """For each candidate, count the customer's purchases of items with the same code."""
        keys, inverse = np.unique((buyer << 32) + basket_codes, return_inverse=True)
        sums = np.append(np.bincount(inverse, counts * (basket_codes >= 0)), 0.0)
        return sums[
            pc.index_in((customer << 32) + candidate_codes, pa.array(keys))
            .fill_null(-1)
            .to_numpy()
        ]

    features = [
        count_purchases(*pair) for pair in zip(bought_codes, codes, strict=True)
    ]
    score = forest.probabilities(features) + np.array(list(bonuses.values()))[source]
    encoded = pa.array(score).dictionary_encode()
    score_rank = _ranks(encoded.dictionary, "descending")[encoded.indices.to_numpy()]
    id_rank = _ranks(ids, "ascending")[item_idx]
    order = np.argsort(
        (customer * len(encoded.dictionary) + score_rank) * len(ids) + id_rank
    )
    if unbought_only:
        basket_item_idx = (
            pc.index_in(bought_ids, ids).fill_null(-1).to_numpy()[bought_idx]
        )
        order = order[count_purchases(basket_item_idx, item_idx)[order] == 0]
    lengths = np.bincount(customer[order])
    rank = np.arange(1, len(order) + 1) - (lengths.cumsum() - lengths).repeat(lengths)
    top_k_idx = order[rank <= k]
    return pa.record_batch(
        {
            "customer_id": batch["customer_id"].take(customer[top_k_idx]),
            "rank": rank[rank <= k].astype(np.int32),
            "item_id": ids.take(item_idx[top_k_idx]),
            "source": pa.array(list(bonuses), ids.type).take(source[top_k_idx]),
            "score": score[top_k_idx],
        }
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())


def _ranks(unique_values: pa.Array, direction: str) -> np.ndarray:
    return pc.rank(unique_values, direction).to_numpy().astype(np.int64) - 1
