"""Tests for report edge cases missing from the sample data, and for approximation error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from catchment.business import DEFAULT_AS_OF
from catchment.reports import counties, queries, staff, stores
from catchment.reports.estimates import estimate_basket_quantiles
from tests.rows import collect_by_key


def test_shift_intervals_are_half_open_and_can_cross_midnight(raw):
    shift = {"employee_id": "E1", "store_id": "S1", "shift_date": "2025-03-08"}
    shifts = raw(
        "employee_shifts",
        *[shift | {"start_time": "22:15", "end_time": "06:00"}] * 2,
        shift | {"start_time": "12:00", "end_time": "12:00"},
        shift | {"start_time": "9:00", "end_time": "17:00"},
    )
    on_shift = ["2025-03-08 22:15:00", "2025-03-09 02:30:00", "2025-03-09 05:59:59.9"]
    off_shift = ["2025-03-08 22:14:59", "2025-03-09 06:00:00", "2025-03-08 12:00:00"]
    lines = [
        {"staff_id": "E1", "transaction_date": ts} for ts in on_shift + off_shift
    ] + [{}]
    report = staff.match_sales_to_shifts(raw.silver(pos=lines)["pos"], shifts)
    assert report.collect() == [("S1", 7, 1, 3, 3, 30, 1)]


def test_competitor_counts_require_strict_json_object_of_integers(raw):
    # Synthetic examples of invalid JSON payloads.
    invalid = [
        '{"A": 1.0}',
        '{"A": "1"}',
        '{"A": null}',
        '{"A": 1, "\\u0041": 2}',
        "{'A': 1}",
    ]
    invalid += [
        '{"A": 1} x',
        '[{"A": 1}]',
        '{"A": 01}',
        '{"A": 1,}',
        '{"A": 1',
        "{}",
        "",
        None,
    ]
    payloads = [' {"\\u0041" : -2,\n"B\\"": 0} ', *invalid]
    silver = raw.silver(
        gis_counties=[
            {"county_id": i, "county_name": i, "competitor_counts_json": payload}
            for i, payload in enumerate(payloads)
        ],
        competitors=[{"competitor_id": "R1", "competitor_name": "A"}],
        competitor_stores=[{"store_id": county, "county": county} for county in (0, 1)],
    )
    report = counties.reconcile_competitor_counts(
        silver["gis_counties"], silver["competitors"], silver["competitor_stores"]
    )
    expected = {("0", "A", -2, 1, 3), ("0", 'B"', 0, 0, 0), ("1", "A", None, 1, None)}
    assert set(report.collect()) == expected


def test_cannibalisation_compares_ninety_days_before_and_after_opening(raw):
    visits = [
        ("old", "2024-01-01", "too early"),
        ("old", "2024-01-02", "moved"),
        ("old", "2024-03-31", "stayed"),
        ("new", "2024-04-01", "moved"),
        ("new", "2024-04-02", "too early"),
        ("new", "2024-06-29", "stayed"),
        ("old", "2024-06-29", "stayed"),
        ("old", "2024-06-30", "moved"),
    ]
    silver = raw.silver(
        stores=[{"store_id": "old"}, {"store_id": "new"}],
        pos=[
            dict(zip(("store_id", "transaction_date", "customer_id"), visit))
            for visit in visits
        ],
    )
    (pair,) = stores.compute_cannibalisation(
        silver["pos"], silver["stores"], DEFAULT_AS_OF
    ).collect()
    assert (pair.new_store_id, *tuple(pair)[3:]) == ("new", 20, 10, -50, 2, 1)


def test_approx_customer_reach_is_within_tolerance_at_every_grouping_level(
    spark, sample
):
    exact = sample.answers.query(
        """
        SELECT coalesce(county, '*'), coalesce(month, '*'), count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, coalesce(lower(trim(store_county, ' ')), '') AS county,
                strftime(transaction_date, '%Y-%m') AS month
            FROM silver_pos WHERE customer_id <> 'ANONYMOUS')
        GROUP BY CUBE (county, month)
        """,
        "silver_pos",
    ).fetchall()
    rows = queries.approx_customer_reach(spark, sample.warehouse.folder).collect()
    estimates = {(row.county_key, row.year_month): row for row in rows}
    assert len(rows) == len(exact)
    for county, month, line_count, customer_count in exact:
        row = estimates[county, month]
        dims = [
            name
            for name, value in (("county", county), ("month", month))
            if value != "*"
        ]
        assert (row.level, row.line_count) == ("_".join(dims) or "total", line_count)
        assert abs(row.approx_customers - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_basket_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    baskets = sample.answers.query(
        "SELECT store_id, sum(final_price_kes) AS total FROM silver_pos"
        " GROUP BY store_id, transaction_id HAVING total IS NOT NULL ORDER BY total",
        "silver_pos",
    )
    totals = defaultdict(list)
    for store, total in baskets.fetchall():
        totals[store].append(total)
        totals["*"].append(total)
    actual = collect_by_key(
        queries.approx_basket_quantiles(spark, sample.warehouse.folder), "store_id"
    )
    assert actual.keys() == totals.keys()
    for store, row in actual.items():
        count = len(totals[store])
        assert (row.scope, row.baskets) == ("all" if store == "*" else "store", count)
        for quantile, value in zip((0.5, 0.9, 0.99), tuple(row)[3:]):
            ranks = range(
                bisect_left(totals[store], value), bisect_right(totals[store], value)
            )
            assert any(
                abs(rank + 1 - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_basket_quantiles_preserve_eighteen_digit_precision(raw):
    large = Decimal("1234567890123456.78")
    small = Decimal("0.07")
    lines = [{"final_price_kes": large}, {"final_price_kes": small, "store_id": "S2"}]
    assert sorted(
        estimate_basket_quantiles(raw.silver(pos=lines)["pos"]).collect()
    ) == [
        ("all", "*", 2, small, large, large),
        ("store", "S1", 1, large, large, large),
        ("store", "S2", 1, small, small, small),
    ]
