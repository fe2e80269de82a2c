"""Helpers for logging and saving the summary reports produced by jobs."""

import logging

from pyspark.sql import DataFrame, Row

from basketwise.operators.labels import feature_density
from basketwise.sources.versions import publish

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20


def log_rows(title: str, report: DataFrame) -> list[Row]:
    """Log and return the first ``MAX_LOGGED_ROWS`` rows of a report."""
    rows = report.take(MAX_LOGGED_ROWS)
    for row in rows:
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )
    return rows


def save_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish a report to ``<output_dir>/reports/<name>``, then log and return it."""
    published = publish(report, f"{output_dir}/reports/{name}")
    log_rows(name, published)
    return published


def check_density(training_set: DataFrame, output_dir: str) -> DataFrame:
    """Publish the feature density report and warn if the training examples are too sparse."""
    report = publish(
        feature_density(training_set), f"{output_dir}/reports/feature_density"
    )
    (density,) = log_rows("feature_density", report)
    if density.too_sparse:
        log.warning(
            "%.1f%% of the training examples have only zero features; "
            "history and the label period may share too few customers",
            100 * density.all_zero_share,
        )
    return report
