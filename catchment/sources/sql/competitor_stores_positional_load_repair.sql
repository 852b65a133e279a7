-- uses: comma_pieces
SELECT
    file_name, line_no,
    p[1] AS store_id, p[2] AS competitor_id, p[4] AS county, p[5] AS town, p[6] AS store_size_sqm,
    p[7] AS store_format, p[8] AS opening_date, p[9] AS estimated_monthly_revenue_kes,
    p[10] AS estimated_daily_customers, p[11] AS location_score, p[12] AS parking_available,
    p[13] AS has_delivery,
    nullif(array_to_string(pieces[14:], ',')[1:10], '') AS last_verified,
    nullif(array_to_string(pieces[14:], ',')[12:31], '') AS data_source,
    len(pieces) <> 15 AS suspect
FROM comma_pieces
WHERE feed = 'competitor_stores' AND len(pieces) >= 14
