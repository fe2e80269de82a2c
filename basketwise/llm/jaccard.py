"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

The sketches of two similar sets differ in at most *slack* blocks, using either set's slack. By the
pigeonhole principle, any slack + 1 blocks of one set include a block shared with the other.

1. Deduplicate identical sets, using the minimum id as their representative.
2. Prune sets whose number of unique blocks exceeds their slack. This removes most sets.
3. Join the rest on their slack + 1 rarest blocks, so common passages generate no candidates.
4. Filter candidates by the Hamming bound, then verify them against their shingles.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from basketwise.functions.parallel import spread, task_count
from basketwise.functions.ranking import top_per_group
from basketwise.functions.tiles import compare_in_tiles
from basketwise.llm.batches import (
    lengths_to_offsets,
    mix64,
    pack,
    run_starts,
    split_batches,
    unpack,
)
from basketwise.llm.components import connected_components
from basketwise.llm.parity import Similarity, folded_sketches, hamming_distances
from basketwise.llm.subsets import prefiltered_inner_join, prefiltered_anti_join
from basketwise.llm.tables import select_id_and_text
from basketwise.sources.workspace import materialize_and_clean_up, materialize

_SHINGLES_PER_RANGE = 2_000_000
_MAX_LEADERS = 2
_NEAREST_TRIED = 4
_STRIP_ROWS = 1024

# The id of a block's set, and the minimum number of shared blocks that set needs to have a match.
_POSTING_DTYPE = np.dtype([("id", "<i8"), ("needed", "<i4")])
_ENTRIES_SCHEMA = "id long, size long, spare int, blocks array<long>, sketch binary, shingles array<long>"
_CANDIDATES_SCHEMA = pa.schema(
    {"low": pa.int64(), "high": pa.int64(), "unfinished": pa.int64()}
)


def _group_identical_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``id`` (the minimum id with the same set)."""

    def hash_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            digests = [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
            }
            yield pa.record_batch(columns)

    set_digests = materialize(
        docs.mapInArrow(
            hash_shingle_sets, "doc_id long, n_shingles long, digest binary"
        )
    )
    min_ids = materialize(
        set_digests.groupBy("digest").agg(F.min("doc_id").alias("id"))
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    class_id = F.when(is_matchable, F.col("id")).otherwise(F.col("doc_id")).alias("id")
    classes = set_digests.join(min_ids, "digest").select(
        "doc_id", "n_shingles", class_id
    )
    return materialize(classes, replacing=[set_digests, min_ids])


def _pack_blocks_by_hash_range(
    similarity: Similarity, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the blocks of each batch into one row per hash range.

    Two occurrences are enough to show that a block is shared, so each batch emits at most two.
    """
    for batch in split_batches(batches):
        entries = similarity.entries(batch["text"])
        keys, offsets = similarity.blocks(entries)
        emit_mask = ~pd.Index(keys).duplicated()
        emit_mask[~emit_mask] = ~pd.Index(keys[~emit_mask]).duplicated()
        counts = np.diff(lengths_to_offsets(emit_mask)[offsets])
        postings = np.empty(len(counts), _POSTING_DTYPE)
        postings["id"] = batch["doc_id"].to_numpy()[entries.rows]
        postings["needed"] = counts - similarity.slack(entries.sizes)
        # A set that already shares enough blocks may have none left to emit, so add a placeholder.
        qualified_indices = np.flatnonzero(postings["needed"] <= 0)
        keys = np.concatenate(
            [keys[emit_mask], mix64(postings["id"][qualified_indices].view(np.uint64))]
        )
        posting_indices = np.concatenate(
            [np.repeat(np.arange(len(counts)), counts), qualified_indices]
        )

        range_ids = (keys >> np.uint64(32)).view(np.int64) * ranges >> 32
        sorted_keys = np.sort(range_ids << 32 | np.arange(len(keys)))
        range_ids = sorted_keys >> 32
        order = sorted_keys & 0xFFFFFFFF
        starts = run_starts(range_ids)
        range_offsets = np.append(starts, len(keys))
        columns = {
            "hash_range": range_ids[starts].astype(np.int32),
            "keys": pack(keys.astype(np.uint32)[order], range_offsets),
            "owners": pack(postings.take(posting_indices[order]), range_offsets),
        }
        yield pa.record_batch(columns)


def _find_shared_block_postings(parcels: pa.Table) -> pa.Table:
    keys, _ = unpack(parcels["keys"].combine_chunks(), np.uint32)
    postings, _ = unpack(parcels["owners"].combine_chunks(), _POSTING_DTYPE)
    keep_mask = pd.Index(keys).duplicated(keep=False) | (postings["needed"] <= 0)
    return pa.table(
        {"doc_id": postings["id"][keep_mask], "needed": postings["needed"][keep_mask]}
    )


def _find_candidate_ids(
    distinct_docs: DataFrame, similarity: Similarity, shingles: int
) -> DataFrame:
    """Return the ids of sets that share enough blocks with other sets to have a possible match.

    Blocks are shuffled as 32-bit keys with their hash range. Collisions only add false positives.
    """
    n_ranges = shingles // _SHINGLES_PER_RANGE + 1
    n_tasks = min(n_ranges, task_count(distinct_docs.sparkSession))
    n_ranges = ceil(n_ranges / n_tasks) * n_tasks
    # Sort so that a retried task produces the same batches as the original attempt.
    packed_blocks = distinct_docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(_pack_blocks_by_hash_range, similarity, n_ranges),
        "hash_range int, keys binary, owners binary",
    )
    return materialize(
        packed_blocks.repartitionById(n_tasks, "hash_range")
        .groupBy("hash_range")
        .applyInArrow(_find_shared_block_postings, "doc_id long, needed int")
        .groupBy("doc_id", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
        .select("doc_id")
        .distinct()
    )


def _build_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))

    for batch in split_batches(batches):
        entries = similarity.entries(batch["text"])
        keys, offsets = similarity.blocks(entries)
        n_spare_blocks = np.diff(offsets) - similarity.slack(entries.sizes) - 1
        # Sparse sets may match only on empty blocks, which are represented by one key per band.
        is_sparse = n_spare_blocks < 0
        keys = np.insert(keys, offsets[1:][is_sparse], entries.bands[is_sparse])
        stored_sizes = np.where(entries.is_guest, 0, entries.sizes)
        columns = {
            "id": batch["doc_id"].take(entries.rows),
            "size": entries.sizes,
            "spare": n_spare_blocks.astype(np.int32),
            "blocks": to_list_array(keys, offsets + lengths_to_offsets(is_sparse)),
            "sketch": pack(*folded_sketches(entries)),
            "shingles": to_list_array(
                entries.shingles, lengths_to_offsets(stored_sizes)
            ),
        }
        yield pa.record_batch(columns)


def _entries(docs: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one row per distinct candidate set and band, each with a unique ``entry`` id."""
    duplicate_ids = materialize(_non_representative_ids(classes, "id"))
    distinct_docs = prefiltered_anti_join(
        docs.dropna(subset="doc_id"), duplicate_ids, "doc_id"
    )
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    candidate_ids = _find_candidate_ids(distinct_docs, similarity, total_shingles)
    candidate_docs = spread(
        prefiltered_inner_join(docs, candidate_ids, "doc_id"), "doc_id"
    ).distinct()
    entries = candidate_docs.mapInArrow(
        partial(_build_sketches, similarity), _ENTRIES_SCHEMA
    )
    entries_with_id = entries.withColumn("entry", F.monotonically_increasing_id())
    return materialize(entries_with_id, replacing=[duplicate_ids, candidate_ids])


def _assign_buckets(entries: DataFrame) -> DataFrame:
    """Bucket entries that share any of their rarest blocks, with the block count as ``weight``.

    A block's *leader* is the entry with the fewest unique blocks among those containing it. Blocks
    with the same leader form one ``bucket``, keyed by that entry, so near-duplicates are paired
    a few times instead of once per block.
    """
    n_blocks = F.size("blocks").alias("filled")
    entry_blocks = entries.select(
        "entry", "spare", n_blocks, F.explode("blocks").alias("block")
    )
    frequency_window = Window.partitionBy("entry").orderBy(F.desc("count"), "block")
    entry_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Materialize aggregates before each join so Spark can split partitions skewed by common blocks.
    shared_blocks = materialize(
        entry_blocks.groupBy("block").count().where(F.col("count") > 1)
    )
    rarest_blocks = materialize(
        entry_blocks.join(shared_blocks, "block")
        .withColumn("place", F.row_number().over(frequency_window))
        .withColumn("own", F.col("filled") - F.count("*").over(entry_window))
        .where(F.col("place") > F.col("spare"))
        .select("block", "entry", "own"),
        replacing=[shared_blocks],
    )
    leaders = materialize(
        rarest_blocks.groupBy("block")
        .agg(
            F.min(F.struct("own", "entry"))["entry"].alias("bucket"),
            F.count("*").alias("holders"),
        )
        .where(F.col("holders") > 1)
    )
    members = (
        rarest_blocks.join(leaders, "block")
        .groupBy("bucket", "entry")
        .agg(F.count("*").alias("weight"))
        .join(entries.select("entry", "id"), "entry")
    )
    return materialize(members, replacing=[rarest_blocks, leaders])


def _leader_pairs(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each set with its most likely matches: the leaders it shares the most blocks with."""
    non_leaders = members.where(F.col("entry") != F.col("bucket"))
    return (
        top_per_group(non_leaders, ["id"], [F.desc("weight"), "bucket"], _MAX_LEADERS)
        .join(entries.selectExpr("entry AS bucket", "id AS leader"), "bucket")
        .select(
            F.least("id", "leader").alias("low"),
            F.greatest("id", "leader").alias("high"),
        )
    )


def _filter_pairs_by_sketch(
    similarity: Similarity,
    nearest: int | None,
    left: pa.RecordBatch,
    right: pa.RecordBatch,
) -> dict:
    """Return cross-component pairs within the Hamming bound, limited to each row's ``nearest``
    closest if set. Pairs from a truncated row have ``unfinished`` set to their bucket.
    """

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left[name].to_numpy(), right[name].to_numpy()

    distances = hamming_distances(left["sketch"], right["sketch"])
    distances = np.maximum(
        distances, np.abs(np.subtract.outer(*get_column_pair("size")))
    )
    is_candidate = similarity.allows(distances, np.add.outer(*get_column_pair("size")))
    is_candidate &= np.not_equal.outer(*get_column_pair("component"))
    is_truncated = is_candidate.sum(axis=1) > (nearest or len(right))
    for row in np.flatnonzero(is_truncated):
        candidates = np.flatnonzero(is_candidate[row])
        is_candidate[
            row, candidates[np.argsort(distances[row, candidates])[nearest:]]
        ] = False
    (rows, columns), (left_ids, right_ids) = np.nonzero(is_candidate), get_column_pair(
        "id"
    )
    pair_ids = left_ids[rows], right_ids[columns]
    unfinished_buckets = pa.array(
        left["bucket"].to_numpy()[rows], mask=~is_truncated[rows]
    )
    return {
        "low": np.minimum(*pair_ids),
        "high": np.maximum(*pair_ids),
        "unfinished": unfinished_buckets,
    }


def _cross_component_pairs(
    members: DataFrame,
    entries: DataFrame,
    similarity: Similarity,
    nearest: int | None = None,
) -> DataFrame:
    """Return candidate pairs of bucket ``members`` that are not yet in the same ``component``.

    Members of a bucket's largest component are never compared with each other, so a large cluster
    of near-duplicates is compared only with entries outside it that share its rare blocks.
    """
    unresolved_buckets = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
    )
    is_outside_largest = (F.col("component") != F.col("largest")).alias("is_outsider")
    member_sketches = materialize(
        members.join(unresolved_buckets, "bucket")
        .join(entries.select("entry", "size", "sketch"), "entry")
        .select("bucket", "id", "component", "size", "sketch", is_outside_largest)
    )
    join_sides = F.when(F.col("is_outsider"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    rows = member_sketches.withColumn("is_left", F.explode(join_sides))
    compare = partial(_filter_pairs_by_sketch, similarity, nearest)
    pairs = compare_in_tiles(rows, compare, _CANDIDATES_SCHEMA, _STRIP_ROWS)
    return materialize(pairs, replacing=[member_sketches])


def _verify_pairs(
    pairs: DataFrame, entries: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``low, high`` pairs that meet the threshold, with their ``jaccard`` index."""
    shingle_sets = entries.where(F.size("shingles") > 0).select("id", "shingles")
    intersection_size = F.col("shared")
    total_size = F.col("total")
    sizes = F.struct(
        F.size(F.array_intersect("ours", "theirs")).cast("long").alias("shared"),
        (F.size("ours").cast("long") + F.size("theirs")).alias("total"),
    )
    return (
        pairs.select("low", "high")
        .distinct()
        .join(shingle_sets.toDF("high", "theirs"), "high")
        .join(shingle_sets.toDF("low", "ours"), "low")
        .select("low", "high", F.inline(F.array(sizes)))
        .where(similarity.allows(total_size - 2 * intersection_size, total_size))
        .select(
            "low",
            "high",
            (intersection_size / (total_size - intersection_size)).alias("jaccard"),
        )
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _find_components(
    docs: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    def get_verified_edges(pairs: DataFrame) -> DataFrame:
        return materialize(_verify_pairs(pairs, entries, similarity).drop("jaccard"))

    entries = _entries(docs, classes, similarity)
    members = _assign_buckets(entries)
    components = connected_components(
        get_verified_edges(_leader_pairs(members, entries))
    )
    for nearest in (_NEAREST_TRIED, None):
        pairs = _cross_component_pairs(
            _with_component(members, components), entries, similarity, nearest
        )
        if pairs.isEmpty():
            break
        if not (edges := get_verified_edges(pairs)).isEmpty():
            components = connected_components(edges.union(components))
        unfinished_buckets = pairs.select(F.col("unfinished").alias("bucket")).dropna()
        if unfinished_buckets.isEmpty():
            break
        members = members.join(materialize(unfinished_buckets.distinct()), "bucket")
    return components


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

    Pairs are ``low, high, jaccard``, with each set identified by its minimum document id. The
    second DataFrame maps each ``doc_id`` to that ``id``. The pair count is quadratic in the size of
    a near-duplicate cluster; :func:`find_similar_groups` avoids enumerating all pairs. Edge cases
    are handled as described in that function.
    """
    docs = select_id_and_text(docs)
    classes = _group_identical_sets(docs, similarity)
    entries = _entries(docs, classes, similarity)
    members = _assign_buckets(entries).withColumn("component", F.col("id"))
    return (
        _verify_pairs(
            _cross_component_pairs(members, entries, similarity), entries, similarity
        ),
        classes,
    )


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Groups are the connected components of the full similarity graph, but pairs already in the same
    component are skipped. Bucket leaders are checked first, then each set's nearest sketches, then
    any remaining candidates.

    A text shorter than one shingle is treated as a single shingle, and long texts are not
    truncated. Rows with null text, no words or a null id match nothing. Duplicate rows each produce
    an output row; different texts with the same id all contribute edges to that id. Empty input
    returns an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = select_id_and_text(docs)
    classes = _group_identical_sets(docs, similarity)
    components = materialize_and_clean_up(
        docs.sparkSession, partial(_find_components, docs, classes, similarity)
    )
    return _with_component(classes, components).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id")
    )


def _non_representative_ids(rows: DataFrame, group_col: str) -> DataFrame:
    """Return the ids that are not the ``group_col`` representative in any of their rows."""
    max_group_ids = rows.groupBy("doc_id").agg(F.max(group_col).alias(group_col))
    return max_group_ids.where(F.col(group_col) < F.col("doc_id")).select("doc_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each group from :func:`find_similar_groups`.

    All columns are preserved. Rows with the same id are one document and are kept or dropped
    together.
    """
    duplicate_ids = materialize(
        _non_representative_ids(find_similar_groups(docs, similarity), "component_id")
    )
    return prefiltered_anti_join(docs, duplicate_ids, "doc_id")
