"""The selector pipeline as separate jobs that communicate only through persisted outputs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketwise.periods import CUTOFFS, Cutoffs
from basketwise.plans.candidates import selector_lookup_build
from basketwise.plans.evaluation import target_outcomes
from basketwise.plans.serving import selector_recommendations, submission_export
from basketwise.settings import AS_OF
from basketwise.sources.tables import Data, DataFolder
from basketwise.sources.workspace import output_folder


def staged_selector_run(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
    as_of: datetime = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the lookup, warm list, submission export and evaluation jobs in sequence.

    Jobs exchange data only by path, so a scheduler can run or retry each one independently.
    """
    output_path = output_folder(spark, output_dir)
    selector_lookup_build(spark, data_dir, output_path, cutoffs, as_of)
    lookups_dir = f"{output_path}/lookups"
    selector_recommendations(
        spark, data_dir, output_path, model_dir=model_dir, lookups_dir=lookups_dir
    )
    export_inputs = replace(
        DataFolder.of(data_dir), warm_lists=f"{output_path}/selector_lists"
    )
    submission_export(spark, export_inputs, output_path, cutoffs)
    evaluation_inputs = replace(export_inputs, submission=f"{output_path}/submission")
    return target_outcomes(spark, evaluation_inputs, output_path, cutoffs)
