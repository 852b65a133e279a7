-- One typed row per line item, and whether it is quarantined.
WITH kept AS (
    SELECT *, max(transaction_date) OVER (PARTITION BY transaction_id) AS basket_date
    FROM pos_raw AS raw
    QUALIFY row_number() OVER (
        PARTITION BY line_item_id
        ORDER BY transaction_date NULLS FIRST, extracted_timestamp, raw) = 1
),
typed AS (
    SELECT
        transaction_id,
        coalesce(
            if(transaction_date IS NULL, as_time(basket_date), as_time(transaction_date)),
            TIMESTAMP '2023-01-01 07:00:00') AS transaction_date,
        store_id, store_county, store_format,
        left(coalesce(
            customer_id, lag(customer_id) OVER basket, lead(customer_id) OVER basket), 15)
            AS customer_id,
        line_item_id, product_id, category, subcategory, product_name,
        as_money(unit_price_kes) AS unit_price_kes,
        abs(as_int(quantity)) AS quantity,
        as_money(total_price_kes) AS total_price_kes,
        as_money(discount_kes) AS discount_kes,
        as_money(final_price_kes) AS final_price_kes,
        payment_method, staff_id, shift, data_source, extracted_timestamp,
        list_count([unit_price_kes, quantity, total_price_kes, discount_kes, final_price_kes])
            AS numbers_given
    FROM kept
    WINDOW basket AS (PARTITION BY transaction_id ORDER BY line_item_id)
)
SELECT
    * EXCLUDE (numbers_given),
    (numbers_given
        > list_count([unit_price_kes, quantity, total_price_kes, discount_kes, final_price_kes])
        OR unit_price_kes < 0 OR final_price_kes < 0 OR discount_kes < 0
        OR discount_kes > total_price_kes) IS TRUE AS quarantined
FROM typed
