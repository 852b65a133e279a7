"""Build a prioritised list of repair actions from the quality check results.

Severities and counts come directly from the check results and are not recomputed here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.operators.combine import union_all
from catchment.quality.checks import SEVERITIES
from catchment.sources.tables import Tables

# Maps (check, severity column) to the metrics that can raise that severity and their remediations.
REMEDIATIONS = {
    ("crm", "crm_duplicates"): {
        "duplicate_count": "Export only each customer's current record, always with its id.",
    },
    ("crm", "email_severity"): {
        "missing_emails": "Ask for an e-mail address when the loyalty card is next shown.",
    },
    ("crm", "date_severity"): {
        "invalid_registration_dates": "Take the date from the sign-up form and resend the record.",
    },
    ("pos", "amount_severity"): {
        "negative_amounts": "Have the tills export refunds apart from sales.",
        "excessive_discounts": "Cap promotions at the line's total in the till software.",
        "zero_unit_prices": "Send the current price list to the tills that sold without a price.",
    },
    ("pos", "date_severity"): {
        "invalid_format": "Set the tills' export to yyyy-MM-dd HH:mm:ss and resend these lines.",
        "out_of_range_low": "Replace the clock battery of tills that date sales before opening.",
        "future_dates": "Synchronise the clocks of tills that run ahead.",
    },
    ("pos", "product_severity"): {
        "missing_product_names": "Register products in the catalogue before they go on sale.",
    },
    ("geography", "site_severity"): {
        "missing_coords": "Make the position a required field of the survey form.",
        "invalid_coords": "Look for swapped axes and lost signs; else survey the site again.",
    },
    ("geography", "county_severity"): {
        "extreme_values": "Check the units of density and unemployment against the census.",
        "data_gaps": "Fill in population and area from the census.",
    },
    ("economic", "series_severity"): {
        "missing_months": "Derive year and month from year_month in the export.",
        "data_gaps": "Request the missing rates; silver uses running means meanwhile.",
        "extreme_volatility": "Confirm these inflation rates with their publisher.",
    },
    ("economic", "indicator_severity"): {
        "unrealistic_values": "Look for rates that were scaled by 10 or 100, and send revisions.",
    },
    ("competitors", "revenue_severity"): {
        "potential_outliers": "Measure these rivals' floors and estimate their revenue again.",
    },
    ("competitors", "profile_severity"): {
        "missing_names": "Name the chain, as reports list rivals by name.",
        "missing_types": "Classify the chain by its main store format.",
    },
    ("market_coverage", "severity"): {
        "markets_without_stores": "Check the county's spelling; if right, consider it for a store.",
        "underserved_markets": "Check that the store list has all of the county's stores.",
        "overserved_markets": "Check that the county's stores enrol their customers.",
    },
    ("orphan_sales", "severity"): {
        "orphaned_lines": "Add the unknown stores to the store list, or correct their tills' id.",
    },
}


def repair_actions(results: Tables) -> DataFrame:
    """Return one row per layer and issue type that failed a check, ranked by severity, then count.

    ``results`` holds the result table of each check, plus the ``scorecard``.
    """
    # The severity of duplicate customer ids comes from the scorecard, not from the CRM check.
    duplicate_severity_df = results["scorecard"].select("layer", "crm_duplicates")
    results = {**results, "crm": results["crm"].join(duplicate_severity_df, "layer")}
    issues_df = union_all(
        results[check_name].select(
            "layer",
            F.lit(check_name).alias("check_name"),
            F.col(severity_col).alias("severity"),
            F.inline(
                F.array(
                    *(
                        _issue_struct(metric, remediation)
                        for metric, remediation in remediations.items()
                    )
                )
            ),
        )
        for (check_name, severity_col), remediations in REMEDIATIONS.items()
    )
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    priority_window = Window.partitionBy("layer").orderBy(
        severity_rank, F.desc("faults"), "check_name", "fault"
    )
    failing_df = issues_df.filter(
        (F.col("severity") != SEVERITIES[-1]) & (F.col("faults") > 0)
    )
    return failing_df.withColumn("priority_rank", F.row_number().over(priority_window))


def _issue_struct(metric: str, remediation: str) -> Column:
    fields = {
        "fault": F.lit(metric),
        "faults": F.col(metric),
        "remedy": F.lit(remediation),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
