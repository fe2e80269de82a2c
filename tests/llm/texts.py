"""Synthetic documents and shared test helpers."""

import pyarrow.parquet as pq

# Covers null and empty text, whitespace, multibyte characters, a duplicate row, a null ID and
# long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Zoë's  café 😀  東京　 x\n\nend "),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (None, "a text without an id"),
    (-(2**63), "a" * 3000),
    (2**63 - 1, " ".join(f"w{number % 7919}." for number in range(30_000))),
]


def random_words(rng, num_words, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def stored(data_dir, table_name, *columns):
    """Read the given columns of a sample Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def reference_connected_components(nodes, edges):
    """Map each node to the minimum node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
