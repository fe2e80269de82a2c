"""Tests for running the text jobs as CLI subcommands."""

import pytest

from basketwise.cli import discover_jobs, main
from basketwise.llm import jobs
from basketwise.sources.versions import read_published
from tests.compare import rows
from tests.llm.texts import stored


@pytest.mark.parametrize(
    ("job", "covered", "table", "key"),
    [
        ("training_sequences", "explode(doc_ids)", "documents", "doc_id"),
        ("fingerprint_table", "doc_id", "documents", "doc_id"),
        ("formatted_chats", "conv_id", "conversations", "conv_id"),
    ],
)
def test_output_keys_match_source_table(
    spark, small_shop, tmp_path, job, covered, table, key
):
    main([job, "--data", small_shop, "--output", str(tmp_path)], discover_jobs(jobs))
    result = read_published(spark, f"{tmp_path}/results/{job}")
    assert set(rows(result.selectExpr(covered))) == set(stored(small_shop, table, key))
