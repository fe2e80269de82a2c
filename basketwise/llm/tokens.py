"""Tokenization using a ``tokenizers`` file.

Token ids are packed into binary values of little-endian unsigned 32-bit integers, which Spark
copies as raw bytes. :func:`unpack_token_ids` converts a packed value to an array.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketwise.llm.batches import (
    lengths_to_offsets,
    split_at_byte_pairs,
    pack,
    split_batches,
    unpack,
)
from basketwise.llm.tables import select_id_and_text

TOKEN_ID = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _byte_level_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level pre-tokenizer always splits:
    non-whitespace followed by whitespace, and a letter followed by sentence punctuation.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[:, list(b" \t\r\n")] = True
    split_table[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return split_table


def safe_split_table(config: dict) -> np.ndarray | None:
    """Return the table of byte pairs where splitting preserves token ids, or None if unknown."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    split_table = _byte_level_split_table()
    added_bytes = [
        np.frombuffer(token["content"].encode(), np.uint8) for token in added_tokens
    ]
    unsafe_conditions = [
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space")
        or config["normalizer"]
        or model.get("type") != "BPE",
        model.get("dropout")
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet()),
        model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(
            split_table[text[:-1], text[1:]].any() or text.max() > 127
            for text in added_bytes
        ),
    ]
    return None if any(unsafe_conditions) else split_table


class Encoder:
    """Batch encoder equivalent to tokenizing each full text without adding special tokens.

    With a byte-level BPE, token ids are cached per task so repeated words are not re-tokenized.
    """

    def __init__(self, tokenizer_json: str, split_table: np.ndarray | None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cuts = split_table
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, appending ``eos_id`` to each text (null as empty)."""
        if self._cuts is None:
            ids, offsets = self._run(texts.fill_null("").to_pylist())
        else:
            ids, offsets = self._by_words(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _run(self, inputs: list, **options) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack(texts)
        words, word_offsets = split_at_byte_pairs(data, offsets, self._cuts)
        unique_words = (
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        if uncached := [word for word in unique_words if word not in self._known]:
            ids, _ = self._run(
                list(batched(uncached, _WORDS_PER_CALL)), is_pretokenized=True
            )
            id_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                unpack(pa.array(uncached))[1],
            )
            self._known.update(
                zip(uncached, pack(ids, id_offsets).to_numpy(zero_copy_only=False))
            )
        encoded = pa.array([self._known[word] for word in unique_words], pa.binary())
        ids, id_offsets = unpack(encoded.take(words.indices), TOKEN_ID)
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a partition function that maps ``doc_id, text`` batches to ``doc_id, ids`` batches.

    The vocabulary file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    split_table = safe_split_table(json.loads(tokenizer_json))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, max_bytes=1 << 20):
            encoder = encoder or Encoder(broadcast_json.value, split_table)
            ids = pack(*encoder.encode(batch["text"], eos_id))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_partition


def tokenize_documents(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Tokenize each full ``text`` (null as empty) and append ``eos_id``; return ``doc_id, ids``."""
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, eos_id)
    return select_id_and_text(docs).mapInArrow(encode, "doc_id long, ids binary")


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert binary token ids to an integer array. Null becomes an empty array."""

    @F.arrow_udf("array<int>")
    def to_array(values: pa.Array) -> pa.Array:
        flat_ids, offsets = unpack(values, TOKEN_ID)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_ids.astype(np.int32)
        )

    return to_array(ids)
