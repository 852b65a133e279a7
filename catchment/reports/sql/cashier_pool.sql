-- uses: silver_hr
SELECT
    employee_id,
    CASE
        WHEN shift IN ('Day', 'Night', 'Standard') THEN shift
        WHEN shift IN ('Midnight', 'Late', 'Double', 'Unknown', 'Invalid') THEN 'Night'
        ELSE 'Day'
    END AS shift_group
FROM silver_hr
WHERE job_title = 'Cashier' AND store_id <> '' AND shift NOT IN ('', 'Off')
    AND (termdate IS NULL OR termdate > DATE '2025-12-31')
