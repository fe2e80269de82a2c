"""SentencePiece encoding, decoding, and sampling of distinct segmentations.

Token ids use the binary format of :mod:`basketwise.llm.tokens`. The model must have byte fallback
and apply no normalization other than one leading space, so that every segmentation round-trips.
"""

from collections.abc import Iterator
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketwise.llm.batches import (
    lengths_to_offsets,
    mix64,
    pack,
    split_batches,
    unpack,
)
from basketwise.llm.lattice import Lattice, Vocabulary
from basketwise.llm.tables import select_id_and_text
from basketwise.llm.tokens import TOKEN_ID

_SPACE_MARKER = "▁"
_SAMPLES_SCHEMA = (
    "doc_id long, sample int, n_tokens long, log_prob double, log_inclusion double,"
    " round_trip boolean, ids binary"
)


def load_vocabulary(model_path: str, alpha: float = 1.0) -> Vocabulary:
    """Load the model's pieces, weighted by their probability raised to the power ``alpha``.

    A unigram model stores log-probabilities. A BPE model stores only its merge order, which
    follows frequency, so its piece probabilities are estimated from rank using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " ﬁ  A\t\n"
    if model.unk_id() in byte_ids or model.normalize(probe) != f" {probe}".replace(
        " ", _SPACE_MARKER
    ):
        raise ValueError(f"{model_path} changes text or has no byte fallback")
    ids = range(model.get_piece_size())
    piece_bytes = [
        model.id_to_piece(i).replace(_SPACE_MARKER, " ").encode() for i in ids
    ]
    special_ids = [
        i
        for i in ids
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    ]
    for i in special_ids:
        piece_bytes[i] = b""
    for byte, i in enumerate(byte_ids):
        piece_bytes[i] = bytes([byte])

    scores = np.array([model.get_score(i) for i in ids])
    normal_ids = np.setdiff1d(ids, special_ids + byte_ids)
    if (scores == np.rint(scores)).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
    scores[byte_ids] = scores[normal_ids].min()
    return Vocabulary(piece_bytes, alpha * scores, byte_ids)


def _decode_to_bytes(
    piece_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode each id sequence to bytes and strip one leading space."""
    data, piece_offsets = unpack(piece_bytes.take(ids))
    decoded = pack(data, piece_offsets[offsets])
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )


def encode_pieces(text: Column | str, model_path: str) -> Column:
    """Encode the full text deterministically. Null is treated as empty text and yields no ids."""
    model_proto = Path(model_path).read_bytes()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_proto)
        for texts in batches:
            sequences = (model.encode(value.as_py() or "") for value in texts)
            yield pa.array(
                [np.array(ids, TOKEN_ID).tobytes() for ids in sequences], pa.binary()
            )

    return encode(text)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode any segmentation to text. Null decodes to an empty string, control and
    out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become U+FFFD."""
    piece_bytes = pa.concat_arrays(
        [load_vocabulary(model_path).spellings, pa.array([b""])]
    )

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        flat_ids, offsets = unpack(values, TOKEN_ID)
        decoded = _decode_to_bytes(
            piece_bytes, np.minimum(flat_ids, len(piece_bytes) - 1), offsets
        )
        return pa.array(
            [value.as_py().decode(errors="replace") for value in decoded], pa.string()
        )

    return decode(ids)


def sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, num_samples: int
) -> pa.RecordBatch:
    """Compute :func:`sample_segmentations` rows for a batch of ``doc_id``, ``text`` and ``seed``."""
    texts = batch["text"]
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    lattice = Lattice(
        vocabulary, pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
    )
    seeds = mix64(batch["seed"].to_numpy().view(np.uint64))
    rollouts = [
        lattice.dive(mix64(seeds + np.uint64(i))) for i in range(1, num_samples + 1)
    ]
    samples = [
        (row, i, *sample)
        for row, seed in enumerate(seeds.tolist())
        for i, sample in enumerate(lattice.top_samples(row, rollouts, Random(seed)))
    ]
    rows, sample_indices, paths, log_probs, log_inclusions = map(list, zip(*samples))
    ids = lattice.piece[np.concatenate(paths)]
    offsets = lengths_to_offsets(list(map(len, paths)))
    original_texts = texts.take(rows).cast(pa.binary())
    columns = {
        "doc_id": batch["doc_id"].take(rows),
        "sample": pa.array(sample_indices, pa.int32()),
        "n_tokens": np.diff(offsets),
        "log_prob": log_probs,
        "log_inclusion": log_inclusions,
        "round_trip": pc.equal(
            _decode_to_bytes(vocabulary.spellings, ids, offsets), original_texts
        ),
        "ids": pack(ids, offsets),
    }
    return pa.record_batch(columns)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``num_samples`` segmentations of each full ``text`` without replacement.

    A segmentation's probability is proportional to the product of its pieces' probabilities to
    the power ``alpha``. Returns ``doc_id``, ``sample`` (zero-based draw order), ``n_tokens``,
    ``log_prob``, ``log_inclusion``, ``round_trip`` (whether it decodes to the text) and ``ids``.
    Weighting a document's samples by ``exp(log_prob - log_inclusion)`` gives unbiased sums.

    Results depend only on ``seed``, ``doc_id`` and the text, not on partitioning or retries, so
    duplicate rows get identical samples; a null id is a valid key. A text with fewer segmentations
    than requested returns all of them with inclusion probability 1; null or empty text returns
    one sample with no ids. Empty input produces empty output. Other columns are ignored, and no
    shuffle is required.
    """
    if num_samples < 1:
        raise ValueError("samples must be positive")
    vocabulary = load_vocabulary(model_path, alpha)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_batch(vocabulary, batch, num_samples)
            for batch in split_batches(batches)
        )

    seeded_docs = select_id_and_text(docs).withColumn(
        "seed", F.xxhash64("doc_id", F.lit(seed))
    )
    return seeded_docs.mapInArrow(sample_partition, _SAMPLES_SCHEMA)
