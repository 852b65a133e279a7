-- uses: site_distances
WITH marked AS (
    SELECT
        *,
        other_id <> location_id AS is_other,
        is_other AND km <= min(km) FILTER (is_other) OVER (PARTITION BY location_id) + 1e-6
            AS is_nearest
    FROM site_distances
)
SELECT
    location_id,
    count(*) FILTER (is_other) AS neighbours,
    coalesce(sum(other_traffic) FILTER (is_other), 0)::BIGINT AS neighbour_traffic,
    min(other_id) FILTER (is_nearest) AS nearest_location_id,
    arg_min(km, other_id) FILTER (is_nearest) AS nearest_km
FROM marked
GROUP BY ALL
