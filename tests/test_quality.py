"""Tests for the data quality scorecard, the stored report and the repair of anonymous rows."""

import re
from collections import Counter

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.quality import anonymous
from catchment.quality.anonymous import RepairRejectedError, cap_anonymous_share
from catchment.quality.assessment import assess_quality
from catchment.quality.checks import CHECKS, CheckedLayer
from tests.rows import collect_by_key


def test_two_high_findings_set_layer_severity_high_and_every_check_is_stored(
    raw, layer
):
    bronze = raw.bronze(crm=[{"customer_id": "C1"}], pos=[{"transaction_date": "soon"}])
    report = assess_quality([CheckedLayer("bronze", bronze, DEFAULT_AS_OF)], layer)
    (scorecard,) = report["scorecard"].collect()
    assert tuple(scorecard) == (
        "bronze",
        "LOW",
        "HIGH",
        "LOW",
        "HIGH",
        "LOW",
        "HIGH",
        5,
        0,
        2,
        0,
        3,
    )
    assert all(not report[check].isEmpty() for check in CHECKS)
    assert report["geography"].first().total_locations == 0


def test_cap_reassigns_just_enough_whole_baskets_and_preserves_other_data(
    sample, layer
):
    pos_raw_df = sample.bronze["pos_raw"]
    outputs = cap_anonymous_share(pos_raw_df, layer)
    baskets = collect_by_key(outputs["anonymous_baskets"], "transaction_id")
    reassigned = [basket for basket in baskets.values() if basket.new_customer_id]
    assert all(
        re.fullmatch(r"CUST_2023\d{6}", basket.new_customer_id) for basket in reassigned
    )

    def build_expected_row(row):
        values = row.asDict()
        if row.customer_id == "ANONYMOUS":
            values["customer_id"] = (
                baskets[row.transaction_id].new_customer_id or "ANONYMOUS"
            )
        return tuple(values.values())

    repaired_rows = outputs["pos_raw"].collect()
    assert Counter(map(tuple, repaired_rows)) == Counter(
        map(build_expected_row, pos_raw_df.collect())
    )
    anonymous_count = sum(row.customer_id == "ANONYMOUS" for row in repaired_rows)
    assert (
        0
        <= len(repaired_rows) // 20 - anonymous_count
        < max(basket.anonymous_rows for basket in reassigned)
    )
    assert outputs["anonymous_share"].first().anonymous_rows == anonymous_count

    # IDs increase over time, so a sample with no time bias splits evenly around the median ID.
    median_id = sorted(baskets)[len(baskets) // 2]
    assert (
        0.4
        < sum(basket.transaction_id < median_id for basket in reassigned)
        / len(reassigned)
        < 0.6
    )


def test_basket_sampling_depends_on_seed_but_not_row_order(raw, layer):
    line_items = [
        {
            "line_item_id": n,
            "transaction_id": n,
            "customer_id": "C1" if n % 10 else "ANONYMOUS",
        }
        for n in range(400)
    ]

    def get_sampled_ids(rows, seed):
        outputs = cap_anonymous_share(raw("pos", *rows), layer, seed=seed)
        return {
            row.transaction_id
            for row in outputs["anonymous_baskets"].dropna().collect()
        }

    assert (
        get_sampled_ids(line_items, seed=1)
        == get_sampled_ids(line_items[::-1], seed=1)
        != get_sampled_ids(line_items, seed=2)
    )


def test_no_baskets_are_reassigned_when_within_cap(raw, layer):
    outputs = cap_anonymous_share(
        raw("pos", {"customer_id": "ANONYMOUS"}, *[{}] * 19), layer
    )
    assert outputs["anonymous_baskets"].collect() == [("T1", 1, None)]


def test_repair_is_not_published_when_cap_is_still_exceeded(raw, layer, monkeypatch):
    initial_snapshot = layer.store(pos_raw=raw("pos", {"customer_id": "ANONYMOUS"}))
    monkeypatch.setattr(anonymous, "_with_new_customers", lambda df, _: df)
    with pytest.raises(RepairRejectedError):
        cap_anonymous_share(initial_snapshot["pos_raw"], layer)
    assert layer.snapshot().version == initial_snapshot.version
