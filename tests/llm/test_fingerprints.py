"""Test fingerprint-based diffs against direct paragraph diffs."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketwise.llm.fingerprints import (
    Sketch,
    compare_versions,
    diff_fingerprints,
    paragraph_keys,
)
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS

LINES = st.lists(
    st.integers(0, 40).map(lambda number: f"é{number} " * (number % 5 + 1)), max_size=60
)


def between(old_text, new_text):
    return Sketch.minus(
        *(Sketch.parse(str(Sketch.of(text))) for text in (old_text, new_text))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(LINES, LINES)
def test_diff_recovers_added_and_removed_paragraphs(old, new):
    texts = "\n".join(old), "\n\n".join(new)
    diff = between(*texts)
    assert Counter(map(paragraph_keys(texts[0]).get, diff.removed)) == Counter(
        old
    ) - Counter(new)
    assert Counter(map(paragraph_keys(texts[1]).get, diff.added)) == Counter(
        new
    ) - Counter(old)
    intersection = Counter(old) & Counter(new)
    union = Counter(old) | Counter(new)
    similarity = (
        len("".join(intersection.elements())) / len("".join(union.elements()))
        if union
        else 1
    )
    assert diff.likeness == similarity


def test_small_diff_decodes_in_one_attempt_and_large_diff_retries():
    lines = [f"paragraph {number}" for number in range(5000)]
    small_diff = between("\n".join(lines), "\n".join([*lines[1:], "new"]))
    large_diff = between("\n".join(lines), "new")
    assert (len(small_diff.removed), len(small_diff.added), small_diff.attempts) == (
        1,
        1,
        1,
    )
    assert (len(large_diff.removed), len(large_diff.added), large_diff.likeness) == (
        5000,
        1,
        0,
    )
    assert large_diff.attempts > 3


@pytest.mark.parametrize("text", [EDGE_CASE_DOCUMENTS[-1][1], "x" * 100_003, "y" * 401])
def test_fingerprint_covers_entire_text_without_line_breaks(text):
    assert sum(map(len, paragraph_keys(text).values())) == len(text)
    assert 1 - 2100 / len(text) < between(text, text[:-1] + "#").likeness < 1


def test_rejects_corrupt_fingerprint():
    corrupt_sketch = Sketch.of("one\ntwo")
    corrupt_sketch.cells[0] += 1 << 50
    with pytest.raises(ValueError, match="damaged"):
        corrupt_sketch.minus(Sketch.of("one"))


def test_compare_versions_handles_edge_case_documents(documents):
    docs_df = documents(EDGE_CASE_DOCUMENTS, "fingerprint", "same_difference")
    versions_df = docs_df.withColumns(
        {"same": F.col("text"), "gone": F.lit(None).cast("string")}
    )
    result_df = compare_versions(versions_df, "same", "gone")
    assert rows(result_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    for row in result_df.withColumn(
        "unknown", diff_fingerprints("fingerprint", "gone")
    ).collect():
        assert row.fingerprint == row.same_fingerprint == str(Sketch.of(row.text or ""))
        assert tuple(row.same_difference) == ([], [], 1.0, 1)
        assert row.gone_difference.likeness == (not row.text)
        assert row.unknown is None
    assert compare_versions(versions_df.limit(0), "same").isEmpty()
