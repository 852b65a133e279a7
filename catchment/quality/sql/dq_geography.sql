-- uses: silver_gis_locations, silver_gis_counties
WITH sites (layer, absent, lat, lon) AS (
    SELECT 'bronze', latitude IS NULL OR longitude IS NULL,
        as_degrees(latitude), as_degrees(longitude)
    FROM gis_locations_raw
    UNION ALL
    SELECT 'silver', latitude IS NULL OR longitude IS NULL, latitude, longitude
    FROM silver_gis_locations
),
counties (layer, absent, people, area, density, jobless) AS (
    SELECT 'bronze', population_2023 IS NULL OR area_sqkm IS NULL, as_int(population_2023),
        as_money(area_sqkm), as_money(population_density_psqkm), as_rate(unemployment_rate)
    FROM gis_counties_raw
    UNION ALL
    SELECT 'silver', population_2023 IS NULL OR area_sqkm IS NULL, population_2023,
        area_sqkm, population_density_psqkm, unemployment_rate
    FROM silver_gis_counties
),
site_findings AS (
    SELECT
        layer,
        count(*) AS total_locations,
        count(*) FILTER (absent) AS missing_coords,
        count(*) FILTER (lat < -4.5 OR lat > 4 OR lon < 34 OR lon > 41) AS invalid_coords,
        avg(lat) AS avg_latitude,
        avg(lon) AS avg_longitude,
        if(missing_coords + invalid_coords > 0, 'HIGH', 'LOW') AS site_severity
    FROM sites
    GROUP BY layer
),
county_findings AS (
    SELECT
        layer,
        count(*) AS county_count,
        count(*) FILTER (people <= 0) AS zero_population,
        count(*) FILTER (area <= 0) AS zero_area,
        count(*) FILTER (density > 10000) AS extreme_density,
        count(*) FILTER (jobless > 50) AS high_unemployment,
        count(*) FILTER (density > 10000 OR jobless > 50) AS extreme_values,
        count(*) FILTER (absent) AS data_gaps,
        if(extreme_values + data_gaps > 0, 'MEDIUM', 'LOW') AS county_severity
    FROM counties
    GROUP BY layer
)
SELECT * FROM site_findings JOIN county_findings USING (layer)
