-- uses: silver_pos
WITH shifts AS (
    SELECT
        store_id, employee_id,
        as_date(shift_date) + as_clock(start_time) AS starts,
        as_date(shift_date) + (end_time < start_time)::INTEGER + as_clock(end_time) AS ends
    FROM employee_shifts_raw
),
lines AS (
    SELECT
        *,
        EXISTS (
            FROM shifts AS s
            WHERE s.store_id = p.store_id AND s.employee_id = p.staff_id
                AND s.starts <= p.transaction_date AND p.transaction_date < s.ends) AS on_shift
    FROM silver_pos AS p
)
SELECT
    store_id,
    count(*) AS line_count,
    count(*) - count(staff_id) AS lines_without_staff,
    count(*) FILTER (on_shift) AS lines_on_shift,
    count(staff_id) FILTER (NOT on_shift) AS lines_off_shift,
    coalesce(sum(final_price_kes) FILTER (staff_id IS NOT NULL AND NOT on_shift), 0)
        AS revenue_off_shift_kes,
    count(DISTINCT staff_id) FILTER (NOT on_shift) AS cashiers_off_shift
FROM lines
GROUP BY ALL
