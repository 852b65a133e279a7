-- uses: silver_stores, keyed_counties, dashboard_county_feed
SELECT
    'store' AS point_type, store_id AS point_id, store_name AS label,
    county_name, latitude, longitude, NULL::DOUBLE AS score
FROM silver_stores JOIN keyed_counties ON county_key = key_of(county) AND wins_lookups
UNION ALL
SELECT
    'expansion', county_id, county_name, county_name, latitude, longitude, expansion_priority_score
FROM dashboard_county_feed JOIN keyed_counties USING (county_name)
WHERE priority_rank <= 9
