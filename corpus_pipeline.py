"""Build a packing plan from raw documents: drop toxic texts and near duplicates, mask PII,
and pack the remaining documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.jaccard import drop_near_duplicates
from basketwise.llm.jobs import build_packing_plan
from basketwise.llm.pii import mask_personal_data
from basketwise.llm.tables import read_table
from basketwise.llm.toxicity import drop_toxic, fit_toxicity
from basketwise.sources.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and adjust ``n_chars`` by the change in text length."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = mask_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", with_personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=[docs])
    return docs
