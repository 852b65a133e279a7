-- uses: silver_gis_locations, silver_competitor_stores, silver_stores
WITH shops AS (
    SELECT
        true AS is_rival, store_id, competitor_id, estimated_monthly_revenue_kes AS revenue,
        as_degrees(latitude) AS lat, as_degrees(longitude) AS lon
    FROM silver_competitor_stores JOIN competitor_positions_raw USING (store_id)
    UNION ALL
    SELECT false, store_id, NULL, NULL, as_degrees(latitude), as_degrees(longitude)
    FROM silver_stores JOIN store_register_raw USING (store_id)
    WHERE (as_date(opening_date) > '2025-12-31' OR as_date(closing_date) <= '2025-12-31')
        IS NOT TRUE
),
distances AS (
    SELECT
        location_id, competition_within_1km, shops.*,
        2 * 6371 * asin(sqrt(
            sin(radians(lat - latitude) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2))
            AS km,
        km <= min(km) OVER (PARTITION BY location_id, is_rival) + 1e-6 AS is_nearest
    FROM silver_gis_locations
    LEFT JOIN shops ON lat BETWEEN -4.5 AND 4 AND lon BETWEEN 34 AND 41
    WHERE latitude BETWEEN -4.5 AND 4 AND longitude BETWEEN 34 AND 41
)
SELECT
    location_id,
    count(*) FILTER (is_rival AND km <= 1) AS rivals_within_1km,
    count(DISTINCT competitor_id) FILTER (km <= 1) AS rival_chains,
    coalesce(sum(revenue) FILTER (km <= 1), 0) AS rival_revenue_kes,
    rivals_within_1km - min(competition_within_1km) AS survey_difference,
    [80, 40, 40, 20, 20, 0][least(rivals_within_1km, 5) + 1] AS competition_score,
    min(store_id) FILTER (is_rival AND is_nearest) AS nearest_rival_id,
    arg_min(km, store_id) FILTER (is_rival AND is_nearest) AS nearest_rival_km,
    min(store_id) FILTER (NOT is_rival AND is_nearest) AS nearest_store_id,
    arg_min(km, store_id) FILTER (NOT is_rival AND is_nearest) AS nearest_store_km
FROM distances
GROUP BY location_id
