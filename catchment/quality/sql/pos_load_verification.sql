SELECT
    count(*) AS line_count,
    count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT store_id) AS stores,
    count(*) - count(staff_id) AS missing_staff,
    count(*) FILTER (shift = 'Invalid') AS invalid_shifts,
    count(*) - count(customer_id) AS missing_customers,
    count(*) FILTER (as_int(quantity) < 0) AS negative_quantities,
    count(*) - count(as_time(transaction_date)) AS invalid_dates,
    count(*) FILTER (product_id LIKE '%FAKE-PROD-%') AS fake_products,
    missing_staff + invalid_shifts + missing_customers + negative_quantities + invalid_dates
        + fake_products AS total_issues,
    100 * count(*) FILTER (regexp_full_match(staff_id, '[A-Z]{2,3}-\d{4}-[A-Z]{3}-\d{4}'))
        / nullif(line_count, 0) AS staff_format_pct,
    100 * count(*) FILTER (shift NOT IN ('Invalid', 'Unknown')) / nullif(line_count, 0)
        AS valid_shift_pct,
    (valid_shift_pct > 95) IS TRUE AS shift_target_met,
    sum(as_money(final_price_kes)) AS total_sales_kes,
    total_sales_kes / nullif(transactions, 0) AS avg_transaction_kes,
    line_count / nullif(transactions, 0) AS lines_per_transaction
FROM pos_raw
