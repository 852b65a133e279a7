-- uses: silver_pos
WITH checked AS (
    SELECT 'bronze' AS layer, * REPLACE (
        as_time(transaction_date) AS transaction_date,
        as_money(unit_price_kes) AS unit_price_kes,
        as_int(quantity) AS quantity,
        as_money(total_price_kes) AS total_price_kes,
        as_money(discount_kes) AS discount_kes,
        as_money(final_price_kes) AS final_price_kes)
    FROM pos_raw
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM silver_pos
)
SELECT
    layer,
    count(*) AS total_lines,
    count(*) FILTER (final_price_kes < 0) AS negative_amounts,
    count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) FILTER (discount_kes > total_price_kes) AS excessive_discounts,
    count(*) FILTER (unit_price_kes <= 0) AS zero_unit_prices,
    avg(final_price_kes) AS avg_line_value,
    if(negative_amounts + excessive_discounts > 0, 'CRITICAL',
       if(zero_unit_prices > 0, 'HIGH', 'LOW')) AS amount_severity,
    count(*) FILTER (year(transaction_date) BETWEEN 2023 AND 2025) AS valid_dates,
    count(*) - count(transaction_date) AS invalid_format,
    count(*) FILTER (year(transaction_date) < 2023) AS out_of_range_low,
    count(*) FILTER (year(transaction_date) > 2025) AS future_dates,
    min(transaction_date)::DATE AS earliest_date,
    max(transaction_date)::DATE AS latest_date,
    if(valid_dates = total_lines, 'LOW', 'HIGH') AS date_severity,
    count(*) FILTER (is_blank(product_id)) AS missing_product_ids,
    count(*) FILTER (is_blank(product_name)) AS missing_product_names,
    count(*) FILTER (is_blank(category)) AS missing_categories,
    if(20 * missing_product_names > total_lines, 'HIGH', 'LOW') AS product_severity,
    count(DISTINCT store_id) AS unique_stores,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT category) AS unique_categories,
    count(DISTINCT subcategory) AS unique_subcategories
FROM checked
GROUP BY layer
