-- uses: silver_crm, silver_pos, silver_gis_locations, silver_economic
WITH targets (metric, metric_name, target) AS (
    VALUES
        ('email', 'Data Completeness (CRM Email)', 95.0),
        ('amount', 'Transaction Data Validity', 99.9),
        ('place', 'Geographic Data Completeness', 98.0),
        ('months', 'Time Series Continuity', 100.0)
),
measured (layer, metric, part, whole) AS (
    SELECT 'bronze', 'email', count(email), count(*) FROM crm_raw
    UNION ALL SELECT 'silver', 'email', count(email), count(*) FROM silver_crm
    UNION ALL SELECT 'bronze', 'amount', count(*) FILTER (as_money(final_price_kes) >= 0), count(*)
    FROM pos_raw
    UNION ALL SELECT 'silver', 'amount', count(*) FILTER (final_price_kes >= 0), count(*)
    FROM silver_pos
    UNION ALL SELECT 'bronze', 'place', count(latitude || longitude), count(*)
    FROM gis_locations_raw
    UNION ALL SELECT 'silver', 'place', count(latitude + longitude), count(*)
    FROM silver_gis_locations
    UNION ALL SELECT 'bronze', 'months', count(DISTINCT year_month), 12
    FROM economic_raw WHERE as_int(year) = 2023
    UNION ALL SELECT 'silver', 'months', count(DISTINCT year_month), 12
    FROM silver_economic WHERE year = 2023
)
SELECT
    layer, metric_name,
    100 * part / nullif(whole, 0) AS current_value,
    target::DOUBLE AS target_value,
    CASE
        WHEN 100 * part >= target * nullif(whole, 0) THEN 'MET'
        WHEN 100 * part >= 0.9 * target * nullif(whole, 0) THEN 'NEAR_MISS' ELSE 'FAILED'
    END AS status,
    100 * current_value / target AS achievement_pct
FROM measured JOIN targets USING (metric)
