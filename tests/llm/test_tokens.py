"""Test that token IDs match the tokenizer's output on unsplit text."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketwise.llm.tokens import (
    Encoder,
    unpack_token_ids,
    safe_split_table,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0 　᠎.,!'aZ9éà東😀", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(bpe_path):
    tokenizer_json = Path(bpe_path).read_text()
    split_table = safe_split_table(json.loads(tokenizer_json))
    assert split_table is not None
    return Encoder(tokenizer_json, split_table)


@settings(max_examples=1000, deadline=None, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        [*plain_ids(t), 7] for t in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizes_edge_case_documents_with_byte_and_word_bpe(documents, name):
    path = resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    result_df = tokenize_documents(
        documents(EDGE_CASE_DOCUMENTS, "ids"), path, 1
    ).select("doc_id", unpack_token_ids("ids"))
    assert list(map(tuple, result_df.collect())) == [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
