"""Test the maximal-segment scan against brute force, and the classifier on held-out labels.

The offensive words in these tests are made up.
"""

from dataclasses import replace
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketwise.llm.jobs import toxicity_scores
from basketwise.llm.tables import read_table
from basketwise.llm.toxicity import (
    Lexicon,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, random_words, stored

INSULTS = ["blarg", "snürk", "florp"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_segments(scores, start, a),
        (a, b - 1),
        *reference_segments(scores, b, end),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b]) for a, b in segments
    ] == reference_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def crowd_text():
    return random_words(Random(5), 80)


@pytest.fixture(scope="module")
def model(spark, crowd_text):
    """Fit a model on examples of which a third are near-duplicates of one toxic document."""
    rng, examples = Random(0), []
    for doc_id in range(900):
        is_toxic = doc_id % 6 == 0 or doc_id >= 600
        words = random_words(rng, 40, 2000)
        if doc_id >= 600:
            words = [*crowd_text, f"copy{doc_id}"]
        examples.append(
            (
                doc_id,
                " ".join(words + rng.choices(INSULTS, k=3 * is_toxic)),
                int(is_toxic),
            )
        )
    train_df = spark.createDataFrame(
        examples, "doc_id long, text string, toxic int"
    ).coalesce(2)
    return fit_toxicity(train_df, train_df)


def test_passage_offsets_are_in_code_points(documents, model):
    benign = " ".join(random_words(Random(1), 3000))
    text = f"😀 Été {benign} “Blarg” you snürk—florp! {benign} FLORP, SNÜRK {benign}"
    toxicity = (
        score_toxicity(documents([(0, "é"), (1, text)]).coalesce(1), model)
        .collect()[1]
        .toxicity
    )
    assert [text[p.start : p.end] for p in toxicity.passages] == [
        "Blarg” you snürk—florp",
        "FLORP, SNÜRK",
    ]
    assert toxicity.passages[0].p_value < toxicity.passages[1].p_value < 0.05
    assert toxicity.score > 0.9


def test_single_toxic_word_scores_lower_in_longer_documents(documents, model):
    docs = [(length, "blarg " + "calm " * length) for length in (10, 1000, 100_000)]
    scores = [
        score
        for _, score in rows(
            score_toxicity(documents(docs), model), "doc_id", "toxicity.score"
        )
    ]
    assert scores[0] > scores[1] > scores[2]


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(
    documents, model, crowd_text
):
    assert drop_toxic(documents([(1, " ".join(crowd_text))]), model).count() == 1


def test_low_scoring_word_is_not_flagged_even_if_clean_examples_had_no_segments(
    documents, model
):
    capped_lexicon = Lexicon(model.lexicon.words, np.minimum(model.lexicon.scores, 0.1))
    docs_df = documents([(1, ("blarg " + "calm " * 30) * 10)])
    toxicity = (
        score_toxicity(docs_df, replace(model, lexicon=capped_lexicon)).first().toxicity
    )
    assert toxicity.passages == [] and toxicity.score < 0.1


def test_edge_case_documents_score_low_and_are_kept(documents, model):
    docs_df = documents(
        [*EDGE_CASE_DOCUMENTS, (99, "blarg florp")], "toxicity", "scan", "_"
    )
    assert rows(drop_toxic(docs_df, model)) == [
        row for row in rows(docs_df) if row[0] != 99
    ]
    assert all(
        0 < score < 1
        for (score,) in rows(score_toxicity(docs_df, model), "toxicity.score")
    )
    assert drop_toxic(documents([]), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (4, 0), (5, None), (None, 1), (777, 1)]]
)
def test_scores_are_zero_without_toxic_training_examples(spark, documents, labels):
    docs_df = documents(EDGE_CASE_DOCUMENTS, "toxic", "fold")
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert set(rows(score_toxicity(docs_df, model), "toxicity.score")) == {(0.0,)}


def test_held_out_recall_and_precision(spark, large_shop):
    labels = dict(stored(large_shop, "labels", "doc_id", "toxic"))
    scored = toxicity_scores(spark, large_shop).collect()
    assert len(scored) == len(stored(large_shop, "documents", "doc_id"))
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.85 and tp / (tp + fp) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_shop, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, small_shop, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, small_shop, "documents").drop("lang", "source")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, small_shop)
    )
