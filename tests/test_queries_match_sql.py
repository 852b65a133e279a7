"""Every query with a SQL definition returns the same rows as that definition."""

import duckdb
import pytest

from catchment.catalog import QUERIES
from catchment.sql_definitions import load_definitions, build_standalone_sql
from tests.sql_check import assert_same_rows

DEFINITIONS = load_definitions()
QUERIES_WITH_SQL = [name for name in QUERIES if name in DEFINITIONS]


@pytest.fixture(scope="module", params=["sample", "corrupted"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, dataset):
    return dataset.run_selected(request, "test_query_on_a_warehouse")


@pytest.mark.parametrize(
    "name",
    [
        "silver_pos",
        "silver_gis_locations",
        "gold_customer_value",
        "revenue_concentration",
    ],
)
def test_splitting_groups_into_blocks_preserves_results(
    spark, corrupted, tiny_blocks, name
):
    corrupted.answers.check(name, QUERIES[name](spark, corrupted.warehouse.folder))


def test_cleaning_matches_sql_with_ansi_mode_disabled(spark, corrupted, configure):
    configure("spark.sql.ansi.enabled", False)
    for name in ("silver_products", "hr_pay_terms", "silver_gis_counties"):
        corrupted.answers.check(name, QUERIES[name](spark, corrupted.extracts))


def test_standalone_sql_needs_only_the_raw_tables(sample):
    connection = duckdb.connect()
    for table in ("pos_raw", "crm_raw"):
        connection.read_parquet(f"{sample.extracts}/{table}.parquet").create_view(table)
    result = connection.sql(build_standalone_sql("top_customers", DEFINITIONS))
    assert_same_rows(
        result.columns, result.fetchall(), *sample.answers.result("top_customers")
    )
