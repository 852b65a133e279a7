WITH shifts AS (
    SELECT employee_id, as_rate(hours_worked) AS hours, as_rate(overtime_hours) AS overtime
    FROM employee_shifts_raw AS raw
    WHERE shift_id NOT ILIKE '%DUP'
    QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY raw) = 1
),
employees AS (
    SELECT
        employee_id,
        count(*) AS total_shifts,
        coalesce(sum(hours), 0)::DECIMAL(18, 2) AS total_hours,
        coalesce(sum(overtime), 0)::DECIMAL(18, 2) AS total_overtime,
        count(*) FILTER (hours IS NULL OR hours < 0) AS invalid_hour_shifts
    FROM shifts
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    avg(total_shifts) OVER () AS avg_shifts,
    avg(total_hours) OVER () AS avg_hours,
    avg(total_overtime) OVER () AS avg_overtime,
    row_number() OVER (ORDER BY total_shifts DESC, employee_id) <= 5 AS is_top_five
FROM employees
