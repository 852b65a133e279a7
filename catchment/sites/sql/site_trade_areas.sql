-- uses: site_distances, silver_gis_locations
WITH RECURSIVE reached (origin, location_id) AS (
    -- The smallest id of an area is also the smallest of its own neighbourhood.
    SELECT location_id, location_id FROM site_distances
    GROUP BY location_id HAVING min(other_id) = location_id
    UNION
    SELECT origin, other_id FROM reached JOIN site_distances USING (location_id)
),
members AS (SELECT location_id, min(origin) AS area_id FROM reached GROUP BY ALL)
SELECT
    location_id, area_id,
    count(*) OVER (PARTITION BY area_id) AS area_sites,
    sum(estimated_daily_traffic) OVER (PARTITION BY area_id)::BIGINT AS area_traffic
FROM members JOIN silver_gis_locations USING (location_id)
