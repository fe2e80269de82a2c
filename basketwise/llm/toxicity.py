"""Toxic passage detection using maximal scoring segments, with a calibrated score per document.

* Each word is scored by its log-odds between toxic and clean documents, under a Dirichlet prior.
* One linear scan (Ruzzo and Tompa, 1999) finds all maximal scoring segments of a text.
* In clean text of ``n`` words, about ``K n exp(-lambda s)`` segments reach the score ``s`` (Karlin
  and Altschul, 1990). This gives each segment a p-value adjusted for document length.
* Evidence is summed over significant passages and mapped to a probability by logistic calibration.

``K``, ``lambda`` and the calibration are fitted on out-of-fold scores.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import expm1, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.sampling import bounded_sample
from basketwise.llm.batches import (
    hash_shingles,
    hash_words,
    mix64,
    split_batches,
    sort_unique_per_row,
    text_slices,
    unpack_with_separator,
)
from basketwise.llm.tables import select_id_and_text
from basketwise.sources.workspace import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.3

_FOLDS = 4
_MIN_DOCUMENTS = 3
_FALSE_DISCOVERY_RATE = 0.2
_MIN_ODDS = 2
_NUM_MINHASHES = 6
_SCAN_SCHEMA = "struct<words: long, segments: array<struct<start: long, end: long, score: double>>>"
_WORD_BYTES = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


class Lexicon(NamedTuple):
    """Hashes of informative ``words`` and their ``scores``, plus a final score for other words."""

    words: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, tail parameters for clean-text segment scores, and calibration coefficients."""

    lexicon: Lexicon
    significance: float
    decay: float = 1.0
    log_rate: float = 0.0
    intercept: float = -np.inf
    slope: float = 0.0


class _Words(NamedTuple):
    """The words (lowercased alphanumeric runs) in a batch of texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray


def _split_words(texts: pa.Array) -> _Words:
    # Both steps map code points one-to-one, so code point offsets are preserved.
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    data, offsets = unpack_with_separator(normalized)
    hashes, starts, ends = hash_words(
        data, np.frombuffer(bytes(data).translate(_WORD_BYTES), bool)
    )
    return _Words(hashes, starts.searchsorted(offsets), starts, ends, data, offsets)


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[tuple[int, int]]:
    """Find all maximal scoring segments in linear time, as (first, last) positive-word indices.

    ``lows`` and ``highs`` are the cumulative scores just before and after each positive word.
    Each candidate's ``lower`` field points to the nearest earlier segment with a smaller ``low``.
    """
    stack: list[_Segment] = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx].low >= low:
                prev_idx = stack[prev_idx].lower
            if prev_idx < 0 or stack[prev_idx].high >= high:
                break
            to_merge = stack[prev_idx]
            del stack[prev_idx:]
            first = to_merge.first
            low = to_merge.low
            prev_idx = to_merge.lower
        stack.append(_Segment(first, last, low, high, prev_idx))
    return [segment[:2] for segment in stack]


def _scan_texts(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    words = _split_words(texts)
    # Fixed-point sums are exact, so a text's result is independent of the rest of its batch.
    unit = 2.0**-20
    lexicon_indices = pd.Index(lexicon.words).get_indexer(words.hashes)
    scores = np.rint(lexicon.scores / unit).astype(np.int64)[lexicon_indices]
    positive = np.flatnonzero(scores > 0)
    highs = np.cumsum(scores)[positive]
    lows = highs - scores[positive]
    segments = [
        (row, start + first, start + last)
        for row, (start, end) in enumerate(
            pairwise(positive.searchsorted(words.bounds).tolist())
        )
        if start < end
        for first, last in maximal_segments(
            lows[start:end].tolist(), highs[start:end].tolist()
        )
    ]
    rows, firsts, lasts = np.array(segments, np.int64).reshape(-1, 3).T
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = (
        words.text_bounds[rows],
        words.starts[positive[firsts]],
        words.ends[positive[lasts]],
    )
    text_starts, starts, ends = (
        pos - continuation_bytes.searchsorted(pos) for pos in byte_offsets
    )
    fields = [
        starts - text_starts,
        ends - text_starts,
        (highs[lasts] - lows[firsts]) * unit,
    ]
    segment_lists = pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays(fields, ["start", "end", "score"]),
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), segment_lists], ["words", "segments"]
    )


def _scan(lexicon: Lexicon) -> Column:
    """Return a struct of the word count (``words``) and maximal scoring ``segments`` of ``text``."""

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_scan_texts(texts[rows], lexicon) for rows in text_slices(texts)]
        )

    return scan_batch("text")


def _scan_by_fold(
    lexicons: Sequence[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = batch.filter(folds == fold)
            scans = _scan_texts(fold_batch["text"], lexicons[fold])
            yield pa.record_batch({"toxic": fold_batch["toxic"], "scan": scans})


def _surprisal(model: ToxicityModel, scan: Column, segment: Column) -> Column:
    """Return -log of the probability that equally long clean text has a segment scoring as high."""
    norm_score = model.decay * segment["score"] - model.log_rate - F.log(scan["words"])
    return F.when(norm_score > 30, norm_score).otherwise(
        -F.log(-F.expm1(-F.exp(-norm_score)))
    )


def _evidence(model: ToxicityModel, scan: Column) -> Column:
    """Sum the surprisal of significant segments, falling back to the highest surprisal."""
    surprisals = F.transform(
        scan["segments"], lambda segment: _surprisal(model, scan, segment)
    )
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -log(model.significance)
    )
    total = F.aggregate(significant, F.lit(0.0), lambda acc, surprisal: acc + surprisal)
    return F.greatest(total, F.array_max(surprisals))


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _split_words(batch["text"])
        shingles, offsets = hash_shingles(words.hashes, words.bounds, 3)
        rows = np.flatnonzero(np.diff(offsets))
        labels = batch.select(["doc_id", "toxic"]).take(rows)
        for _ in range(_NUM_MINHASHES):
            shingles = mix64(shingles)
            minhashes = np.minimum.reduceat(shingles, offsets[rows]).view(np.int64)
            yield labels.append_column("least", pa.array(minhashes))


def _find_near_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of examples that are near-duplicates of earlier ones with the same label.

    Without deduplication, a cluster of near-duplicates would make all its words look informative.
    """
    hashes = materialize(
        examples.mapInArrow(_compute_minhashes, "doc_id long, toxic int, least long")
    )
    first_per_hash = hashes.groupBy("toxic", "least").agg(
        F.min("doc_id").alias("doc_id")
    )
    originals = (
        first_per_hash.groupBy("doc_id")
        .count()
        .where(F.col("count") * 2 >= _NUM_MINHASHES)
    )
    duplicate_ids = (
        hashes.select("doc_id").distinct().join(originals, "doc_id", "left_anti")
    )
    return materialize(duplicate_ids, replacing=[hashes])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=1 << 23):
        cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for cell in np.unique(cells):
            words = _split_words(batch["text"].filter(cells == cell))
            doc_words, _ = sort_unique_per_row(words.hashes, words.bounds)
            unique_words, counts = np.unique(
                doc_words.view(np.int64), return_counts=True
            )
            cell_column = np.full(len(unique_words), cell, np.int8)
            yield pa.record_batch(
                {"word": unique_words, "cell": cell_column, "documents": counts}
            )


def _log_likelihood_ratio(toxic, clean, toxic_share: float, log_fn):
    """Compute Dunning's statistic from a word's counts; ``log_fn`` must suit columns or arrays."""
    total, eps = toxic + clean + 1e-9, 1e-9
    return toxic * log_fn((toxic + eps) / (total * toxic_share)) + clean * log_fn(
        (clean + eps) / (total * (1 - toxic_share))
    )


def _fit_lexicon(
    words: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    num_tests: int,
    prior: float,
) -> Lexicon:
    """Fit log-odds from (clean, toxic) ``counts``, pooling uninformative words into one entry."""
    if not totals.all():
        return Lexicon(words[:0], np.zeros(1))
    shares = totals / totals.sum()
    # Apply Benjamini-Hochberg across all tested words, using Chernoff bounds on their p-values.
    p_values = np.exp(
        -_log_likelihood_ratio(counts[:, 1], counts[:, 0], shares[1], np.log)
    )
    sorted_p = np.sort(p_values)
    significant_p = sorted_p[
        sorted_p * num_tests <= _FALSE_DISCOVERY_RATE * np.arange(1, len(sorted_p) + 1)
    ]
    # In large samples, a very common word can be significant despite a negligible effect size.
    effect_sizes = np.diff(np.log((counts + prior * shares) / totals))[:, 0]
    informative = (p_values <= significant_p.max(initial=-1)) & (
        np.abs(effect_sizes) >= log(_MIN_ODDS)
    )
    smoothed = (
        np.vstack([counts[informative], totals - counts[informative].sum(axis=0)])
        + prior * shares
    )
    rates = smoothed / smoothed.sum(axis=0)
    scores = np.log(rates[:, 1] / rates[:, 0])
    # Unknown words never count as toxic, even if more words indicate clean text than toxic text.
    scores[-1] = min(scores[-1], 0)
    return Lexicon(words[informative], scores)


def _fit_fold_lexicons(
    examples: DataFrame, prior: float, max_words: int
) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on all examples."""
    cell_cols = [f"cell_{i}" for i in range(2 * _FOLDS)]
    counts = materialize(
        examples.mapInArrow(_count_words, "word long, cell byte, documents long")
        .groupBy("word")
        .agg(
            *(
                F.sum(
                    F.when(F.col("cell") == i, F.col("documents")).otherwise(0)
                ).alias(name)
                for i, name in enumerate(cell_cols)
            )
        )
    )
    clean, toxic = (sum(map(F.col, cell_cols[label::2])) for label in (0, 1))
    has_min_support = clean + toxic >= _MIN_DOCUMENTS
    num_tests, *sums = counts.agg(
        F.count_if(has_min_support), *map(F.sum, cell_cols)
    ).first()
    totals = np.array([value or 0 for value in sums]).reshape(_FOLDS, 2)
    toxic_share = (totals[:, 1].sum() + 0.5) / (totals.sum() + 1)
    llr = _log_likelihood_ratio(toxic, clean, float(toxic_share), F.log)
    table = (
        counts.where(has_min_support)
        .orderBy(llr.desc(), "word")
        .limit(max_words)
        .toArrow()
    )

    words = table["word"].to_numpy().view(np.uint64)
    fold_counts = np.column_stack(
        [table[name].to_numpy() for name in cell_cols]
    ).reshape(-1, _FOLDS, 2)
    train_masks = [np.arange(_FOLDS) != held_out for held_out in range(_FOLDS + 1)]
    return [
        _fit_lexicon(
            words,
            fold_counts[:, mask].sum(axis=1),
            totals[mask].sum(axis=0),
            num_tests,
            prior,
        )
        for mask in train_masks
    ]


def _fit_tail(model: ToxicityModel, clean_scans: DataFrame) -> ToxicityModel:
    """Fit the exponential tail of clean-text segment scores from their first two moments."""
    segments = clean_scans.select(
        "scan.words", F.posexplode_outer("scan.segments.score")
    )
    doc_word_count = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("words"))
    aggregates = [
        F.sum(doc_word_count),
        F.count("col"),
        F.avg("col"),
        F.stddev_pop("col"),
    ]
    num_words, num_segments, mean, stddev = (
        value or 0 for value in segments.agg(*aggregates).first()
    )
    # For independent words, lambda is 1 and K is roughly the informative words' share of toxic text.
    # Real text can only be burstier, so K keeps that lower bound even if clean text has no segments.
    decay = 1 / max(round(stddev, 6), 1.0)
    location = max(decay * round(mean, 6) - 1, 0.0)
    informative_share = -expm1(model.lexicon.scores[-1]) or 1.0
    log_rate = max(
        log((num_segments + 1) / (num_words + 1)) + location, log(informative_share)
    )
    return replace(model, decay=decay, log_rate=log_rate)


def _fit_calibration(
    model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression by Newton's method. Evidence is already a log-likelihood ratio, so
    a weak prior shrinks the slope towards 1, which also keeps it finite under perfect separation.
    """
    if not toxic.any():
        return model
    prior_mean = np.array([0.0, 1.0])
    precision = np.diag([0.1, 1.0])
    design = np.column_stack([np.ones(len(toxic)), evidence])
    weights = prior_mean.copy()
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + precision
        gradient = design.T @ (toxic - probs) + precision @ (prior_mean - weights)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(4 * np.abs(step).max(), 1.0)
    intercept, slope = weights.round(6).tolist()
    return replace(model, intercept=intercept, slope=slope)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 250_000,
    max_words: int = 50_000,
    prior: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of the documents in ``labels`` (``doc_id, toxic``).

    At most ``max_labelled`` labels are used, sampled by id hash, and at most ``max_words`` words
    are scored individually, which bounds the model size. ``prior`` is the Dirichlet weight per
    word, and ``significance`` is the maximum p-value for a segment to count as a toxic passage.
    Words are counted once per document, and near-duplicates with the same label are deduplicated.

    Null labels and labels without a matching document are ignored, and an id with conflicting
    labels is treated as toxic. If there are no toxic examples, the model scores everything 0.
    """
    with scratch_scope(docs.sparkSession):
        examples = _prepare_examples(docs, labels, max_labelled)
        *fold_lexicons, full_lexicon = _fit_fold_lexicons(examples, prior, max_words)
        scans = examples.mapInArrow(
            partial(_scan_by_fold, fold_lexicons), f"toxic int, scan {_SCAN_SCHEMA}"
        )
        scanned = materialize(scans)
        model = _fit_tail(
            ToxicityModel(full_lexicon, significance), scanned.where("toxic = 0")
        )
        evidence = _evidence(model, F.col("scan")).alias("evidence")
        table = scanned.select("toxic", evidence).limit(max_labelled).toArrow()
    return _fit_calibration(
        model, table["evidence"].to_numpy(), table["toxic"].to_numpy() == 1
    )


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Materialize labelled documents (``text``, ``toxic``, ``fold``) and drop near-duplicates."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long")
    )
    doc_labels = doc_labels.agg(
        F.max((F.col("toxic").cast("int") != 0).cast("int"))
    ).toDF("doc_id", "toxic")
    doc_labels = materialize(bounded_sample(doc_labels, ["doc_id"], max_labelled))
    fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS))
    # Both id tables have at most max_labelled rows, so broadcast them to avoid shuffling the text.
    labelled = (
        select_id_and_text(docs)
        .join(F.broadcast(doc_labels), "doc_id")
        .withColumn("fold", fold)
    )
    labelled = materialize(labelled)
    return labelled.join(
        F.broadcast(_find_near_duplicate_ids(labelled)), "doc_id", "left_anti"
    )


def _probability(model: ToxicityModel, scan: Column) -> Column:
    return 1 / (1 + F.exp(-(model.intercept + model.slope * _evidence(model, scan))))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct ``output_col`` with a ``score`` from 0 to 1 and the toxic ``passages`` of ``text``.

    Each passage has ``start`` and ``end`` code point offsets, its summed log-odds and a ``p_value``.
    Scoring uses only the text, without truncation. Null or empty text has no passages and gets the
    zero-evidence score. All rows and columns are preserved; an existing ``output_col`` is replaced.
    """
    scan = F.col(output_col)

    def with_p_value(segment: Column) -> Column:
        return segment.withField("p_value", F.exp(-_surprisal(model, scan, segment)))

    segments = F.transform(scan["segments"], with_p_value)
    passages = F.filter(
        segments, lambda segment: segment["p_value"] <= model.significance
    )
    result = F.struct(
        _probability(model, scan).alias("score"), passages.alias("passages")
    )
    return docs.withColumn(output_col, _scan(model.lexicon)).withColumn(
        output_col, result
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    scored = score_toxicity(docs, model, temp_col)
    return scored.where(F.col(temp_col)["score"] < threshold).drop(temp_col)
