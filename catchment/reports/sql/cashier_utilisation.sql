-- uses: cashier_pool, silver_pos
WITH loads AS (
    SELECT staff_id AS employee_id, count(DISTINCT transaction_id) AS baskets
    FROM silver_pos
    GROUP BY ALL
),
members (employee_id, shift_group) AS (
    SELECT employee_id, unnest([shift_group, 'All']) FROM cashier_pool
    UNION ALL
    SELECT NULL, 'All'
)
SELECT
    shift_group,
    count(employee_id) AS pool_size,
    count(baskets) AS cashiers_used,
    avg(baskets) AS avg_transactions,
    first(employee_id ORDER BY baskets DESC, employee_id) FILTER (baskets > 0) AS most_active_id,
    max(baskets) AS most_transactions,
    first(employee_id ORDER BY baskets, employee_id) FILTER (baskets > 0) AS least_active_id,
    min(baskets) AS least_transactions
FROM members LEFT JOIN loads USING (employee_id)
GROUP BY ALL
