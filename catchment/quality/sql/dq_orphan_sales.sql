-- uses: silver_pos, silver_stores
WITH checked (layer, store_id, listed) AS (
    SELECT 'bronze', store_id, store_id IN (SELECT store_id FROM stores_raw) FROM pos_raw
    UNION ALL
    SELECT 'silver', store_id, store_id IN (SELECT store_id FROM silver_stores) FROM silver_pos
)
SELECT
    layer,
    if(bool_and(listed), 'LOW', 'HIGH') AS severity,
    count(*) AS total_lines,
    count(DISTINCT store_id) AS stores_in_transactions,
    count(DISTINCT store_id) FILTER (listed) AS stores_matched,
    stores_in_transactions - stores_matched AS store_id_gap,
    count(*) FILTER (NOT listed) AS orphaned_lines,
    100 * orphaned_lines / total_lines AS orphaned_pct
FROM checked
GROUP BY layer
