-- uses: silver_pos
WITH usual AS (
    SELECT staff_id, shift
    FROM silver_pos
    WHERE shift IS NOT NULL
    GROUP BY staff_id, shift
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY count(*) DESC, shift) = 1
),
totals AS (
    SELECT
        staff_id,
        count(DISTINCT transaction_id) AS transactions,
        sum(final_price_kes) AS total_sales_kes
    FROM silver_pos
    WHERE staff_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    totals.*,
    coalesce(shift, 'Unknown') AS usual_shift,
    row_number() OVER (ORDER BY transactions DESC, staff_id) <= 5 AS is_top_five
FROM totals LEFT JOIN usual USING (staff_id)
