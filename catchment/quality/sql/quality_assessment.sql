-- uses: dq_crm, dq_pos, dq_geography, silver_crm
WITH emails (layer, often_null) AS (
    SELECT 'bronze', 10 * count(email) < 7 * count(*) FROM crm_raw
    UNION ALL SELECT 'silver', 10 * count(email) < 7 * count(*) FROM silver_crm
),
grades AS (
    SELECT
        layer,
        if(duplicate_count > 0, 'CRITICAL', 'LOW') AS crm_duplicates,
        if(often_null, 'HIGH', 'LOW') AS crm_emails,
        if(negative_amounts > 0, 'CRITICAL', 'LOW') AS pos_amounts,
        if(invalid_format > 0, 'HIGH', 'LOW') AS pos_dates,
        if(missing_coords > 0, 'MEDIUM', 'LOW') AS site_coordinates,
        [crm_duplicates, crm_emails, pos_amounts, pos_dates, site_coordinates] AS found
    FROM emails JOIN dq_crm USING (layer) JOIN dq_pos USING (layer) JOIN dq_geography USING (layer)
)
SELECT
    * EXCLUDE (found),
    if('CRITICAL' IN found, 'CRITICAL',
       if(crm_emails = 'HIGH' AND pos_dates = 'HIGH', 'HIGH', 'GOOD')) AS overall_quality_status,
    5 AS total_checks,
    len([g FOR g IN found IF g = 'CRITICAL'])::INTEGER AS critical_issues,
    len([g FOR g IN found IF g = 'HIGH'])::INTEGER AS high_issues,
    len([g FOR g IN found IF g = 'MEDIUM'])::INTEGER AS medium_issues,
    len([g FOR g IN found IF g = 'LOW'])::INTEGER AS low_issues
FROM grades
