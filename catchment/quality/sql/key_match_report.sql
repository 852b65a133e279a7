WITH links (link, target) AS (
    VALUES ('pos_staff', 95), ('pos_product', 98), ('pos_customer', NULL), ('pos_store', NULL),
        ('shift_staff', NULL), ('shift_store', NULL)
),
ids (link, id, known) AS (
    SELECT 'pos_staff', staff_id,
        staff_id IN (SELECT employee_id FROM hr_raw WHERE job_title = 'Cashier')
    FROM pos_raw
    UNION
    SELECT 'pos_product', product_id,
        product_id IN (SELECT p.product_id FROM products_raw AS p WHERE p.category IS NOT NULL)
    FROM pos_raw
    UNION
    SELECT 'pos_customer', customer_id, customer_id IN (SELECT customer_id FROM crm_raw)
    FROM pos_raw WHERE customer_id <> 'ANONYMOUS'
    UNION
    SELECT 'pos_store', store_id, store_id IN (SELECT store_id FROM stores_raw) FROM pos_raw
    UNION
    SELECT 'shift_staff', employee_id, employee_id IN (
        SELECT h.employee_id FROM hr_raw AS h
        WHERE h.store_id IS NOT NULL AND (year(as_date(h.termdate)) <= 2025) IS NOT TRUE)
    FROM employee_shifts_raw
    UNION
    SELECT 'shift_store', store_id, store_id IN (SELECT store_id FROM stores_raw)
    FROM employee_shifts_raw
)
SELECT
    link,
    count(id) AS distinct_keys,
    count(id) FILTER (known) AS matched_keys,
    distinct_keys - matched_keys AS unmatched_keys,
    if(distinct_keys > 0, 100 * matched_keys / distinct_keys, 0) AS match_pct,
    match_pct > target AS target_met
FROM links LEFT JOIN ids USING (link)
GROUP BY link, target
