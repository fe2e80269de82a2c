"""End-to-end tests for the corpus pipeline. The toxic words and email address are synthetic."""

import zlib
from random import Random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from basketwise.llm.tables import read_table
from tests.compare import rows
from tests.llm.texts import random_words


def write_corpus(spark, data_dir, docs, labels):
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, documents, plain_ids, tmp_path):
    rng = Random(0)
    clean = {doc_id: " ".join(random_words(rng, 60)) for doc_id in range(100, 300)}
    toxic = {
        doc_id: " ".join([*random_words(rng, 30), "blarg", "florp"])
        for doc_id in range(40)
    }
    # The toxic near duplicate has the lower ID, so filtering must run first to keep the clean one.
    toxic[50] = f"{clean[100]} blarg florp"
    duplicates = {400: clean[101], 401: f"{clean[102]} more"}
    edge_cases = {500: "write to jo@example.com", 501: None, 502: ""}
    labels = [(n, 0) for n in clean] + [(n, 1) for n in range(30)]
    df = documents(
        list((clean | toxic | duplicates | edge_cases).items()),
        "lang",
        "source",
        "spans",
    )
    data_dir = write_corpus(spark, tmp_path, df, labels)

    docs = original_docs = read_table(spark, data_dir, "documents")
    masked = clean | edge_cases | {500: "write to [EMAIL]"}
    expected_by_stage = [clean | duplicates | edge_cases, clean | edge_cases, masked]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == original_docs.dtypes
        assert rows(docs, "doc_id", "text") == sorted(expected.items())
    assert rows(docs.filter("doc_id = 500"), "n_chars") == [(16,)]
    assert rows(
        corpus_pipeline.packed(spark, docs, data_dir), "doc_id", "ids_crc32"
    ) == [
        (n, zlib.crc32(np.array([*plain_ids(text), 0], "<u4")))
        for n, text in sorted(masked.items())
    ]


def test_handles_empty_corpus(spark, documents, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents([]), [])
    ).isEmpty()
