WITH shift_forms AS (
    SELECT CASE
        WHEN shift_hours LIKE '%-%' THEN 'Time range format'
        WHEN as_rate(shift_hours) IS NOT NULL THEN 'Numeric format'
        ELSE 'Other format'
    END AS form
    FROM hr_raw
    WHERE NOT is_blank(shift_hours)
),
repeated AS (
    SELECT employee_id FROM hr_raw
    WHERE employee_id NOT ILIKE '%DUP%' GROUP BY ALL HAVING count(*) > 1
)
SELECT
    'unreadable_number' AS probe,
    unnest(['unit_cost_kes', 'retail_price_kes', 'margin_percentage', 'popularity_score'])
        AS finding,
    unnest([
        count(*) - count(any_size(unit_cost_kes)),
        count(*) - count(any_size(retail_price_kes)),
        count(*) - count(any_size(margin_percentage)),
        count(*) - count(any_size(popularity_score))]) AS cases
FROM products_raw
UNION ALL
SELECT 'shift_hours_format', finding, (SELECT count(*) FROM shift_forms WHERE form = finding)
FROM unnest(['Time range format', 'Numeric format', 'Other format']) AS forms (finding)
UNION ALL
SELECT 'repeated_id', 'employee_id', count(*) FROM repeated
