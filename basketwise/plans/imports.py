"""Jobs that import recommendation lists and submissions produced by another system."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators.quality import validate_submission
from basketwise.sources import submission, warm_lists
from basketwise.sources.tables import Data, read_table


def warm_lists_import(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Parse JSON files of per-customer lists into ranked rows and log unreadable files."""
    files = read_table(spark, data_dir, "prior_rec_files")
    warm_lists.report_unreadable(files)
    return warm_lists.list_rows(warm_lists.parse_lists(files))


def unreadable_list_files(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return each list file skipped by the import, with the reason, so it can be redelivered."""
    return warm_lists.unreadable_files(read_table(spark, data_dir, "prior_rec_files"))


def submission_import(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Parse each customer's latest submission record into ranked rows and log rejected lines."""
    parsed = submission.parse_lines(read_table(spark, data_dir, "prior_submission"))
    submission.report_rejected(parsed)
    return submission.submission_rows(submission.get_latest_records(parsed))


def rejected_submission_lines(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the submission lines rejected by the import so they can be corrected."""
    parsed = submission.parse_lines(read_table(spark, data_dir, "prior_submission"))
    return submission.rejected_lines(parsed)


def submission_validation_report(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Validate a submission against the expected format, target customers and item catalog."""
    return validate_submission(
        submission.parse_lines(read_table(spark, data_dir, "prior_submission")),
        read_table(spark, data_dir, "ground_truth"),
        read_table(spark, data_dir, "item_catalog"),
    )
