WITH cells (table_name, attribute, attribute_value) AS (
    SELECT 'pos_raw', 'payment_method', payment_method FROM pos_raw
    UNION ALL SELECT 'pos_raw', 'shift', shift FROM pos_raw
    UNION ALL SELECT 'pos_raw', 'hour', strftime(as_time(transaction_date), '%H') FROM pos_raw
    WHERE as_time(transaction_date) IS NOT NULL
    UNION ALL SELECT 'employee_shifts_raw', 'shift_type', shift_type FROM employee_shifts_raw
    UNION ALL SELECT 'products_raw', 'category', category FROM products_raw
    UNION ALL SELECT 'products_raw', 'seasonality', seasonality FROM products_raw
    UNION ALL SELECT 'hr_raw', 'department', department FROM hr_raw
    UNION ALL SELECT 'hr_raw', 'shift', shift FROM hr_raw
    UNION ALL SELECT 'crm_raw', 'county', county FROM crm_raw
    UNION ALL SELECT 'crm_raw', 'customer_segment', customer_segment FROM crm_raw
)
SELECT
    table_name, attribute, attribute_value,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, attribute) AS pct
FROM cells
GROUP BY table_name, attribute, attribute_value
QUALIFY attribute_value IS NOT NULL
