-- uses: silver_gis_locations
-- Every site inside the country with each site at most a kilometre away, itself included.
WITH placed AS (
    SELECT
        location_id, estimated_daily_traffic AS traffic,
        radians(latitude) AS lat, radians(longitude) AS lon
    FROM silver_gis_locations
    WHERE latitude BETWEEN -4.5 AND 4 AND longitude BETWEEN 34 AND 41
)
SELECT
    a.location_id, b.location_id AS other_id, b.traffic AS other_traffic,
    2 * 6371 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))
        AS km
FROM placed AS a JOIN placed AS b ON b.lat BETWEEN a.lat - 2 / 6371 AND a.lat + 2 / 6371
WHERE km <= 1
