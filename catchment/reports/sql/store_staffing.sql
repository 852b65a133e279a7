-- uses: silver_hr, cashier_pool
WITH workplaces AS (
    SELECT
        store_id,
        store_id = '' AS is_head_office,
        count(*) AS employees,
        count(*) FILTER (job_title = 'Store Manager') AS managers,
        count(*) FILTER (job_title = 'Cashier') AS cashiers,
        count(*) FILTER (termdate IS NULL OR termdate > DATE '2025-12-31') AS active_employees,
        count(*) FILTER (shift_group = 'Day') AS day_cashiers,
        count(*) FILTER (shift_group = 'Night') AS night_cashiers
    FROM silver_hr LEFT JOIN cashier_pool USING (employee_id)
    GROUP BY ALL
)
SELECT
    *,
    avg(employees) FILTER (NOT is_head_office) OVER () AS avg_store_employees,
    avg(managers) FILTER (NOT is_head_office) OVER () AS avg_store_managers,
    avg(cashiers) FILTER (NOT is_head_office) OVER () AS avg_store_cashiers
FROM workplaces
