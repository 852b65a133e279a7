"""POS cleaning avoids shuffling most line items, and its size optimisations lose no data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from catchment.operators import codebook, dedup, sieve
from catchment.operators.codebook import Codebook
from catchment.operators.sieve import Sieve
from catchment.silver import filing
from catchment.silver.pos import clean_pos
from catchment.sources.scratch import materialize
from catchment.sources.tables import create_small_dataframe
from tests.rows import collect_column_by_key
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_shuffles_only_rows_needed_for_imputation_or_dedup(
    raw, configure, monkeypatch, few_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(dedup, "FEW_KEYS", few_keys)
    line_items = [
        {"transaction_id": n // 4, "customer_id": f"C{n}"} for n in range(400)
    ]
    line_items[5]["customer_id"] = line_items[8]["customer_id"] = line_items[20][
        "transaction_date"
    ] = None
    cleaned_df = clean_pos(
        materialize(
            raw("pos", *line_items, line_items[9] | {"line_item_id": "L000009"})
        )
    )
    assert 0 < count_shuffled_rows(cleaned_df, "product_name") < 20
    customer_ids = collect_column_by_key(cleaned_df, "line_item_id", "customer_id")
    assert (len(customer_ids), customer_ids["L000005"], customer_ids["L000008"]) == (
        400,
        "C4",
        "C9",
    )


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_key_filter_splits_all_rows_without_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(2000).selectExpr("string(nullif(id % 1000, 0)) AS name")
    key_filter = Sieve.of(df.filter("name IS NULL OR name LIKE '%00'"), "name")
    matched, unmatched = (
        Counter(fn(df).collect()) for fn in (key_filter.caught, key_filter.passed)
    )
    assert matched + unmatched == Counter(df.collect()) and not matched & unmatched
    assert {(None,), *((f"{n}00",) for n in range(1, 10))} <= matched.keys()
    assert len(matched) < 200


def test_dictionary_encoding_round_trips_encoded_and_unencoded_values(
    spark, monkeypatch
):
    monkeypatch.setattr(codebook, "MAX_CODES", 2)
    values = (
        [("tea", None)] * 3 + [(None, None)] * 2 + [("tea", "green"), (None, "tea")]
    )
    df = create_small_dataframe(spark, values, "name string, kind string")
    encoder = Codebook(df, df.columns)
    encoded_df = encoder.encode(df)
    assert encoded_df.filter(F.coalesce("name", "kind").isNotNull()).count() == 2
    assert Counter(encoder.decode(encoded_df).collect()) == Counter(values)


def test_raw_values_can_be_restored_from_stored_line_items(raw, layer, configure):
    configure(filing.ROWS_PER_PARTITION_SETTING, 1)
    # The unusual formats are synthetic.
    raw_values = ["2", "2.00", "2.005", " 2", "+2", "-2", "-0.00", "two", "", None]
    line_items = [
        {column: value}
        for column in ("quantity", "discount_kes", "category")
        for value in raw_values
    ]
    raw_df = raw("pos", *line_items)
    with layer.change() as change:
        filing.write_validated_table(change, "pos", clean_pos(raw_df), raw_df)
    stored_df = filing.read_with_quarantine(change, "pos")
    assert Counter(
        stored_df.select(*filing.restore_raw_columns()).collect()
    ) == Counter(raw_df.collect())
    assert stored_df.filter(
        "raw_row.quantity = '2' OR raw_row.discount_kes = '2.00'"
    ).isEmpty()
