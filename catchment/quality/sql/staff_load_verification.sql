WITH people AS (
    SELECT
        count(*) AS employee_rows,
        count(DISTINCT employee_id) AS distinct_employee_ids,
        count(*) - count(*) FILTER (employee_id SIMILAR TO '[A-Z]{2,3}-\d{4}-[A-Z]{3}-\d{4}')
            AS malformed_ids,
        count(*) - count(store_id) AS head_office_staff,
        count(store_id) AS store_staff,
        count(*) FILTER (job_title = 'Store Manager') AS managers,
        count(*) FILTER (job_title = 'Cashier') AS cashiers
    FROM hr_raw
),
shifts AS (
    SELECT
        count(*) AS shift_rows,
        count(DISTINCT employee_id) AS employees_with_shifts,
        sum(as_rate(hours_worked)) AS total_hours,
        sum(as_rate(overtime_hours)) AS total_overtime_hours,
        100 * count(*) FILTER (as_rate(overtime_hours) > 0) / nullif(shift_rows, 0)
            AS overtime_shift_pct
    FROM employee_shifts_raw
)
SELECT * FROM people POSITIONAL JOIN shifts
