"""Fixtures for tokenizers and small document DataFrames."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketwise.llm.jobs import BYTE_BPE
from basketwise.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path():
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def plain_ids(bpe_path):
    """Return a function that tokenizes a whole text directly to get reference token IDs."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def documents(spark):
    """Return a ``(doc_id, text)`` DataFrame factory. Extra column names add dummy columns."""

    def make_documents(pairs, *extra_columns):
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
            **{
                name: pa.array(["clash"] * len(pairs), pa.string())
                for name in extra_columns
            },
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(3)

    return make_documents
