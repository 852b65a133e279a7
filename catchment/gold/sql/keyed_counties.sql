-- uses: silver_gis_counties
-- The counties with the key that others match them by; a blank name matches nothing.
SELECT
    *,
    nullif(key_of(county_name), '') AS county_key,
    county_id = min(county_id) OVER (PARTITION BY key_of(county_name)) AS wins_lookups
FROM silver_gis_counties
