-- uses: silver_pos, silver_crm, silver_products, silver_hr, silver_stores, silver_gis_counties
-- uses: silver_gis_locations, silver_economic, silver_competitors, silver_competitor_stores
WITH counts (table_name, rows_in, rows_loaded, rows_screened) AS (
    SELECT 'pos', (SELECT count(*) FROM pos_raw), count(*), (SELECT count(*) FROM screened_pos)
    FROM silver_pos
    UNION ALL
    SELECT 'crm', (SELECT count(*) FROM crm_raw), count(*),
        (SELECT count(*) FROM typed_crm WHERE place = 1)
    FROM silver_crm
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products_raw), count(*), count(*) FROM silver_products
    UNION ALL
    SELECT 'hr', (SELECT count(*) FROM hr_raw), count(*), count(*) FROM silver_hr
    UNION ALL
    SELECT 'stores', count(*), (SELECT count(*) FROM silver_stores), count(*) FROM stores_raw
    UNION ALL
    SELECT 'gis_counties', (SELECT count(*) FROM gis_counties_raw), count(*), count(*)
    FROM silver_gis_counties
    UNION ALL
    SELECT 'gis_locations', (SELECT count(*) FROM gis_locations_raw), count(*),
        count(*) + (SELECT count(*) FROM gis_locations_raw AS raw WHERE is_blank(raw.county))
    FROM silver_gis_locations
    UNION ALL
    SELECT 'economic', (SELECT count(*) FROM economic_raw), count(*), count(*) FROM silver_economic
    UNION ALL
    SELECT 'competitors', count(*), (SELECT count(*) FROM silver_competitors), count(*)
    FROM competitors_raw
    UNION ALL
    SELECT 'competitor_stores', (SELECT count(*) FROM competitor_stores_raw), count(*),
        (SELECT count(*) FROM typed_competitor_stores)
    FROM silver_competitor_stores
)
SELECT
    table_name, rows_in, rows_loaded,
    rows_screened - rows_loaded AS rows_quarantined,
    rows_in - rows_screened AS rows_dropped
FROM counts
