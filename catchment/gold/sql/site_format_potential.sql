-- uses: silver_gis_locations, keyed_counties
WITH sites AS (
    SELECT s.*, c.avg_household_income_kes AS income
    FROM silver_gis_locations AS s
    LEFT JOIN keyed_counties AS c ON c.county_key = key_of(s.county) AND c.wins_lookups
)
SELECT
    location_id,
    CASE
        WHEN income > 150000 AND property_size_sqm > 500 THEN 'Supermarket'
        WHEN income > 80000 AND property_size_sqm > 200 THEN 'Neighborhood Store'
        ELSE if(property_size_sqm > 100, 'Convenience Store', 'Express Store')
    END AS suggested_store_format,
    (estimated_daily_traffic::BIGINT * if(income > 150000, 750, if(income > 80000, 270, 120))
        )::DECIMAL(18, 2) AS estimated_monthly_potential_kes,
    ((folded(zoning) IN ('commercial', 'mixed use')
        AND folded(building_condition) IN ('good', 'excellent')) IS TRUE)::INTEGER
        AS infrastructure_ready_flag
FROM sites
