"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from basketwise.llm import jaccard
from basketwise.llm.batches import pack
from basketwise.llm.components import connected_components
from basketwise.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from basketwise.llm.jobs import near_duplicate_groups
from basketwise.llm.parity import Similarity, folded_sketches, hamming_distances
from tests.compare import rows
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    reference_connected_components,
    random_words,
    stored,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold=0.75):
    return {
        (a, b): overlap / len(x | y)
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(x & y)) and overlap / len(x | y) >= threshold
    }


def reference_clusters(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    component_ids = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets)
    )
    return sorted(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate groups around the threshold and across bands, plus a dense cluster,
    a transitive chain and documents that share a passage."""
    rng, texts = Random(seed), []

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    for length in (3, 7, 8, 12, 40, 120, 135, 160, 250, 275, 330, 540):
        base = random_words(rng, length)
        texts += [base[: round(length * rng.uniform(0.6, 1))] for _ in range(4)]
        texts += [
            replace_random_words(base, rng.randint(0, length // 25 + 1))
            for _ in range(6)
        ]
    cluster_base = random_words(rng, 130)
    chain = random_words(rng, 500)
    passage = random_words(rng, 60)
    texts += [replace_random_words(cluster_base, rng.randint(2, 4)) for _ in range(150)]
    texts += [chain[start : start + 74] for start in range(0, 400, 10)]
    texts += [passage + random_words(rng, rng.randint(5, 60)) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, -20)]


def test_sketch_distances_never_exceed_the_symmetric_difference():
    texts = [text for _, text in generate_near_duplicates(0) if len(text.split()) < 90]
    entries = Similarity().entries(pa.array(texts))
    sketches = pack(*folded_sketches(entries))
    shingle_sets = list(map(shingles, texts))
    exact_distances = np.array(
        [[len(x ^ y) for y in shingle_sets] for x in shingle_sets]
    )
    distances = hamming_distances(sketches, sketches)
    assert (
        distances <= exact_distances
    ).all() and distances.sum() > 0.7 * exact_distances.sum()


def test_sample_data_groups_match_brute_force(spark, medium_shop):
    docs = stored(medium_shop, "documents", "doc_id", "text")
    assert rows(near_duplicate_groups(spark, medium_shop)) == reference_clusters(docs)


def test_groups_are_exact_when_ranges_and_tiles_are_small(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "_STRIP_ROWS", 40)
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_RANGE", 5000)
    monkeypatch.setattr(jaccard, "_NEAREST_TRIED", 1)
    docs = generate_near_duplicates(1)
    assert rows(find_similar_groups(documents(docs))) == reference_clusters(docs)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.5), (1, 0.9)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(documents, width, threshold):
    docs = generate_near_duplicates(2)
    min_ids = {shingles(text, width): doc_id for doc_id, text in reversed(docs)}
    edges_df, members_df = find_similar_pairs(
        documents(docs), Similarity(width, threshold)
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_ids.items()}, threshold
    )
    assert rows(edges_df) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert rows(members_df, "doc_id", "id") == [
        (i, min_ids[shingles(t, width)]) for i, t in docs
    ]


def test_deduplicates_edge_case_documents(documents):
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    duplicates = [
        (8, "THE  same\nrow twice"),
        (9, "a text without an id"),
        (10, long_text[100:]),
    ]
    pair_at_threshold = [(11, "a b c d e f g"), (12, "a b c d e f g h")]
    docs = EDGE_CASE_DOCUMENTS + duplicates + pair_at_threshold + [(13, "É"), (14, "é")]
    docs_df = documents(docs, "id", "digest", "component_id", "count", "word")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == [
        row for row in rows(docs_df) if row[0] not in (8, 12, 2**63 - 1)
    ]


@pytest.mark.parametrize("pairs", [[], [(1, None), (2, " "), (None, "no id")]])
def test_handles_input_without_similar_pairs(documents, pairs):
    expected = {(doc_id, len(shingles(text)), doc_id) for doc_id, text in pairs}
    assert set(rows(find_similar_groups(documents(pairs)))) == expected


def test_components_merge_across_tasks(session_with):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=20
    )
    expected_roots = reference_connected_components(range(150), edges)
    assert rows(components_df) == [
        (node, root) for node, root in expected_roots.items() if node != root
    ]
