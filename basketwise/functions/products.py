"""Top-k dot products between a block of customers and a block of items. Runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUSTOMERS_PER_BATCH = 128


def top_k_by_dot_product(customers: pa.Table, items: pa.Table, limit: int) -> pa.Table:
    """Return each customer's top ``limit`` items by the dot product of their ``vector`` columns.

    Items in the customer's ``bought`` list are excluded. Ties are broken by item id.
    """
    items = items.sort_by("item_id")
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(customers) and len(items):
        customer_vectors = _to_vector_matrix(customers)
        item_vectors = _to_vector_matrix(items).T
        buyer_idx = pc.list_parent_indices(customers["bought"]).to_numpy()
        bought_idx = pc.index_in(pc.list_flatten(customers["bought"]), items["item_id"])
        buyer_idx = buyer_idx[bought_idx.is_valid().to_numpy()]
        bought_idx = bought_idx.drop_null().to_numpy()
        for start in range(0, len(customers), _CUSTOMERS_PER_BATCH):
            end = start + _CUSTOMERS_PER_BATCH
            scores = customer_vectors[start:end] @ item_vectors
            batch_slice = slice(*buyer_idx.searchsorted([start, end]))
            scores[buyer_idx[batch_slice] - start, bought_idx[batch_slice]] = -np.inf
            row, column = _top_k_indices(scores, limit)
            results.append((row + start, column, scores[row, column]))
    customer_idx, item_idx, score = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "customer_id": customers["customer_id"].take(customer_idx),
            "rank": _rank_within_groups(customer_idx).astype(np.int32),
            "item_id": items["item_id"].take(item_idx),
            "score": score,
        }
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(1, len(group_ids) + 1) - group_ids.searchsorted(group_ids)


def _top_k_indices(scores: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``limit`` finite scores in each row.

    Ties are broken by the lowest column index.
    """
    kth = max(scores.shape[1] - limit, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    row, column = np.divmod(np.flatnonzero(scores >= threshold), scores.shape[1])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    mask = (_rank_within_groups(row) <= limit) & np.isfinite(scores[row, column])
    return row[mask], column[mask]
