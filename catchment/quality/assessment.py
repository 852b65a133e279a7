"""Run the full data quality suite and summarise it as a scorecard and repair actions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import first_match
from catchment.quality.checks import (
    CHECKS,
    EMAIL_METRIC,
    SEVERITIES,
    CheckedLayer,
    classify_severity,
)
from catchment.quality.remedies import repair_actions
from catchment.session import run_concurrently
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.tables import Tables


def assess_quality(
    layers: Sequence[CheckedLayer], report_layer: Layer, run_id: str | None = None
) -> Snapshot:
    """Run every check on every given layer and publish the results as one report.

    The report has one table per check, plus ``scorecard`` and ``repair_actions``. These two are
    derived from the stored metrics to avoid rescanning the input tables. No input is modified.
    """
    with report_layer.change(run_id=run_id) as change:
        change.drop(*CHECKS)

        def run_check(task: tuple[str, CheckedLayer]) -> None:
            check_name, layer = task
            change.append(check_name, CHECKS[check_name](layer))

        run_concurrently(report_layer.spark, run_check, product(CHECKS, layers))
        change.replace(
            "scorecard", _build_scorecard(_extract_scorecard_metrics(change))
        )
        change.replace("repair_actions", repair_actions(change))
    return change


def _extract_scorecard_metrics(results: Tables) -> DataFrame:
    """Return the metrics required by the scorecard, with one row per layer."""
    email_metric_df = results["monitoring"].filter(F.col("metric_name") == EMAIL_METRIC)
    metrics_df = email_metric_df.select(
        "layer", F.col("current_value").alias("email_present_pct")
    )
    for check_name in ("crm", "pos", "geography"):
        metrics_df = metrics_df.join(results[check_name], "layer")
    return metrics_df


def _build_scorecard(metrics_df: DataFrame) -> DataFrame:
    severity_cols = {
        "crm_duplicates": classify_severity(CRITICAL=F.col("duplicate_count") > 0),
        "crm_emails": classify_severity(HIGH=F.col("email_present_pct") < 70),
        "pos_amounts": classify_severity(CRITICAL=F.col("negative_amounts") > 0),
        "pos_dates": classify_severity(HIGH=F.col("invalid_format") > 0),
        "site_coordinates": classify_severity(MEDIUM=F.col("missing_coords") > 0),
    }
    issue_counts = {
        level: len(severity_cols)
        - F.size(F.array_remove(F.array(*severity_cols), level))
        for level in SEVERITIES
    }
    status = first_match(
        [
            (issue_counts["CRITICAL"] > 0, "CRITICAL"),
            (issue_counts["HIGH"] > 1, "HIGH"),
        ],
        "GOOD",
    )
    return metrics_df.withColumns(severity_cols).select(
        "layer",
        *severity_cols,
        status.alias("overall_quality_status"),
        F.lit(len(severity_cols)).alias("total_checks"),
        *(
            count.alias(f"{level.lower()}_issues")
            for level, count in issue_counts.items()
        ),
    )
