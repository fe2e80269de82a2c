"""Find near-duplicate embeddings with a product-quantised index and exact cosine reranking.

1. Each distinct vector is encoded and assigned to its nearest inverted list.
2. An int8 copy is sent to the shards holding the lists it probes. Distance lookup tables select
   the candidates that may have a match, allowing for all quantisation and rounding error.
3. Only candidates are shuffled at full precision, for an exact cosine check within each list.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import product
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.parallel import task_count
from basketwise.functions.sampling import bounded_sample
from basketwise.functions.tiles import compare_in_tiles
from basketwise.llm.batches import pack, unpack
from basketwise.llm.components import connected_components, min_connected_ids
from basketwise.llm.quantizer import (
    SUBSPACE_WIDTH,
    Quantizer,
    fit_quantizer,
    from_bytes,
    to_bytes,
    normalize_vectors,
)
from basketwise.llm.subsets import prefiltered_inner_join
from basketwise.sources.schemas import empty_table
from basketwise.sources.workspace import materialize

log = logging.getLogger(__name__)

_STRIP_ROWS = 1024
_SHARD_ROWS = 8192
# Tolerance for single-precision rounding error in the lookup tables.
_ROUNDING_TOLERANCE = 2e-3
_CODES_SCHEMA = (
    "probed array<long>, code binary, error float, rounded binary, rounding_error float"
)
_CANDIDATES_SCHEMA = pa.schema(
    {"id": pa.int64(), "bucket": pa.int64(), "is_left": pa.bool_()}
)
_TILE_LINKS_SCHEMA = pa.schema(
    {"id": pa.int64(), "least": pa.int64(), "links": pa.int64()}
)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: value.isNotNull() & (F.abs(value) < inf))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    return F.struct(
        F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
    )


def _encode(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), _STRIP_ROWS):
            batch = input_batch.slice(start, _STRIP_ROWS)
            vectors = normalize_vectors(batch["vector"], quantizer.width)
            probed = quantizer.nearest_lists(vectors, quantizer.probes)
            codes, errors = quantizer.encode(vectors, probed[:, 0])
            rounded, rounding_errors = to_bytes(vectors)
            offsets = np.arange(len(vectors) + 1, dtype=np.int32)
            encoded_columns = {
                "probed": pa.ListArray.from_arrays(
                    offsets * probed.shape[1], probed.ravel()
                ),
                "code": pack(codes.ravel(), offsets * codes.shape[1]),
                "error": errors,
                "rounded": pack(rounded.ravel(), offsets * rounded.shape[1]),
                "rounding_error": rounding_errors,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | encoded_columns
            )


def _split_into_strips(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_STRIP_ROWS, len(rows), _STRIP_ROWS))


def _search_tile(
    quantizer: Quantizer,
    min_cosine: float,
    queries: pa.RecordBatch,
    members: pa.RecordBatch,
) -> dict:
    """Return the members and queries in each list of a tile that distance bounds cannot prune."""
    member_codes = unpack(members["code"])[0].reshape(len(members), -1)
    query_codes = unpack(queries["code"], np.int8)[0].reshape(len(queries), -1)
    member_ids, query_ids = (side["id"].to_numpy() for side in (members, queries))
    member_lists, probed = (
        side["lists"].flatten().to_numpy() for side in (members, queries)
    )
    probe_to_query = np.arange(len(queries)).repeat(
        pc.list_value_length(queries["lists"]).to_numpy()
    )
    # By the triangle inequality, this bound never prunes a pair that meets the threshold.
    radii = sqrt(2 - 2 * min_cosine) + members["error"].to_numpy() + _ROUNDING_TOLERANCE
    query_errors = queries["error"].to_numpy()

    candidates = set()
    for list_id in np.intersect1d(member_lists, probed).tolist():
        member_idx = np.flatnonzero(member_lists == list_id)
        query_idx = probe_to_query[probed == list_id]
        for rows, columns in product(
            _split_into_strips(member_idx), _split_into_strips(query_idx)
        ):
            distances = quantizer.distances(
                from_bytes(query_codes[columns]), list_id, member_codes[rows]
            )
            in_range = distances <= np.add.outer(radii[rows], query_errors[columns])
            in_range &= np.not_equal.outer(member_ids[rows], query_ids[columns])
            candidates.update(
                (i, list_id, False)
                for i in member_ids[rows[in_range.any(axis=1)]].tolist()
            )
            candidates.update(
                (i, list_id, True)
                for i in query_ids[columns[in_range.any(axis=0)]].tolist()
            )
    return {
        name: [row[i] for row in candidates]
        for i, name in enumerate(_CANDIDATES_SCHEMA.names)
    }


def _find_candidates(
    index: DataFrame, num_vectors: int, quantizer: Quantizer, min_cosine: float
) -> DataFrame:
    """Return the indexed vectors that may have a match. ``meetings`` holds the lists (``bucket``)
    in which each is a candidate, either as a query (``is_left``) or as a member."""
    target_shards = max(ceil(num_vectors / _SHARD_ROWS), task_count(index.sparkSession))
    num_shards = min(target_shards, quantizer.lists)

    def get_shard(list_id: Column) -> Column:
        # Consecutive lists share the centroid of their first half, and tend to be probed together.
        return F.call_function("div", list_id * num_shards, F.lit(quantizer.lists))

    def explode_by_shard(
        lists: Column, code_col: str, error_col: str, is_left: bool
    ) -> DataFrame:
        shard = F.explode(F.array_distinct(F.transform(lists, get_shard)))
        return index.withColumn("bucket", shard).select(
            "id",
            "bucket",
            F.filter(
                lists, lambda list_id: get_shard(list_id) == F.col("bucket")
            ).alias("lists"),
            F.col(code_col).alias("code"),
            F.col(error_col).alias("error"),
            F.lit(is_left).alias("is_left"),
        )

    members = explode_by_shard(F.slice("probed", 1, 1), "code", "error", is_left=False)
    queries = explode_by_shard(
        F.col("probed"), "rounded", "rounding_error", is_left=True
    )
    search = partial(_search_tile, quantizer, min_cosine)
    strip_rows = max(_STRIP_ROWS, 2 * min(num_vectors // num_shards, _SHARD_ROWS))
    candidates = materialize(
        compare_in_tiles(members.union(queries), search, _CANDIDATES_SCHEMA, strip_rows)
        .groupBy("id")
        .agg(F.collect_set(F.struct("bucket", "is_left")).alias("meetings"))
    )
    full_vectors = index.select("id", "copies", "vector", "probed")
    return materialize(
        prefiltered_inner_join(full_vectors, candidates, "id"),
        replacing=[index, candidates],
    )


def _rerank_tile(
    width: int, min_cosine: float, queries: pa.RecordBatch, members: pa.RecordBatch
) -> dict:
    """Return the match count (``links``) and minimum connected id (``least``) of each matched
    vector in a tile."""

    def map_sides(func) -> tuple[np.ndarray, np.ndarray]:
        return np.asarray(func(members)), np.asarray(func(queries))

    member_vectors, query_vectors = map_sides(
        lambda side: normalize_vectors(side["vector"], width)
    )
    ids = map_sides(lambda side: side["id"])
    copies = map_sides(lambda side: side["copies"])
    is_match = member_vectors @ query_vectors.T >= min_cosine
    is_match &= np.equal.outer(
        *map_sides(lambda side: pc.list_value_length(side["vector"]))
    )

    # Avoid double counting: a pair that is also compared in the query's own list is only counted
    # where the lower id is the query.
    query_lists, query_list_idx = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probed = members["probed"].flatten().to_numpy().reshape(len(members), -1)
    compared_twice = np.column_stack(
        [(probed == list_id).any(axis=1) for list_id in query_lists]
    )[:, query_list_idx]
    is_match &= np.where(
        compared_twice, np.greater.outer(*ids), np.not_equal.outer(*ids)
    )

    rows, columns = np.nonzero(is_match)
    n_links = np.concatenate([is_match @ copies[1], copies[0] @ is_match])
    ids = np.concatenate(ids)
    min_ids = min_connected_ids(ids, rows, columns + len(members))
    return {
        "id": ids[n_links > 0],
        "least": min_ids[n_links > 0],
        "links": n_links[n_links > 0],
    }


def _reranked(shortlisted: DataFrame, width: int, min_cosine: float) -> DataFrame:
    bucket = F.col("bucket")
    is_left = F.col("is_left")
    probed = F.col("probed")
    # Candidate buckets are collected per id, and different vectors may share an id.
    is_own_bucket = F.when(is_left, F.array_contains(probed, bucket)).otherwise(
        probed[0] == bucket
    )
    candidates = (
        shortlisted.select("id", "copies", "vector", "probed", F.inline("meetings"))
        .filter(is_own_bucket)
        .withColumns({"home": probed[0], "probed": F.when(~is_left, probed)})
    )
    rerank = partial(_rerank_tile, width, min_cosine)
    return materialize(
        compare_in_tiles(candidates, rerank, _TILE_LINKS_SCHEMA, _STRIP_ROWS),
        replacing=[shortlisted],
    )


def _find_tile_links(
    distinct_vectors: DataFrame,
    min_cosine: float,
    recall: float,
    list_rows: int,
    sample_values: int,
) -> DataFrame:
    num_vectors, max_dim = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not num_vectors:
        return empty_table(
            distinct_vectors.sparkSession, "id long, least long, links long"
        )
    width = ceil(max_dim / (2 * SUBSPACE_WIDTH)) * 2 * SUBSPACE_WIDTH
    sample = (
        bounded_sample(distinct_vectors, ["id"], ceil(sample_values / width))
        .toArrow()
        .sort_by("id")
    )
    training_vectors = normalize_vectors(sample["vector"].combine_chunks(), width)
    quantizer = fit_quantizer(
        training_vectors, ceil(num_vectors / list_rows), min_cosine, recall
    )
    log.info(
        "%d vectors in %d lists, %d probes each",
        num_vectors,
        quantizer.lists,
        quantizer.probes,
    )

    index_schema = f"{distinct_vectors.schema.toDDL()}, {_CODES_SCHEMA}"
    index = materialize(
        distinct_vectors.mapInArrow(partial(_encode, quantizer), index_schema)
    )
    return _reranked(
        _find_candidates(index, num_vectors, quantizer, min_cosine),
        quantizer.width,
        min_cosine,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    list_rows: int = 256,
    sample_values: int = 1 << 22,
) -> DataFrame:
    """Match vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    For each input row, returns ``vec_id``, ``n_links`` (the match count), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that equals ``vec_id``). Vectors
    are indexed in inverted lists of about ``list_rows`` rows, and each probes enough lists to
    reach the target ``recall`` for pairs exactly at the threshold. There are no false positives,
    and no false negatives within the probed lists. The index is fitted on a sample of at most
    ``sample_values`` scalar values.

    Identical vectors are deduplicated before the search, and skewed lists are split into tiles
    that emit counts rather than pairs. Counting matches within a cluster of non-identical near
    duplicates is still quadratic in the cluster size, but is distributed across many tasks.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null id
    match nothing, and vectors of different lengths never match. Duplicate rows match each other.
    Different vectors with the same id do not, but their other matches are combined. Empty input
    gives an empty result. Columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall <= 1:
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding")
    is_valid = vec_id.isNotNull() & _is_finite_nonzero(vector)
    distinct_vectors = materialize(
        embeddings.filter(is_valid)
        .groupBy(vector.alias("vector"))
        .agg(F.min(vec_id).alias("id"), F.count("*").alias("copies"))
    )
    tile_links = _find_tile_links(
        distinct_vectors, min_cosine, recall, list_rows, sample_values
    )
    matches_by_digest = (
        distinct_vectors.select(
            _hash_vector(F.col("vector")).alias("digest"), "id", "copies"
        )
        .join(tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(tile_links.select("id", "least")), "id", "left")
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component = F.coalesce("component", "id", "vec_id")
    return (
        embeddings.select(
            vec_id, F.when(is_valid, _hash_vector(vector)).alias("digest")
        )
        .join(matches_by_digest, "digest", "left")
        .select(
            "vec_id",
            n_links.alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
