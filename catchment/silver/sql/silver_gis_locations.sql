WITH sites AS (
    SELECT
        *,
        'LOC-' || upper(left(trimmed(county), 4)) || '-' || substr(location_id, 9, 10) AS new_id,
        key_of(county) AS county_key,
        as_degrees(latitude) AS own_latitude,
        as_degrees(longitude) AS own_longitude,
        coalesce(as_int(estimated_daily_traffic), 0) AS traffic
    FROM gis_locations_raw AS raw
    WHERE NOT is_blank(county)
    QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY as_date(last_survey_date) DESC, raw) = 1
),
donors AS (SELECT * FROM sites WHERE own_latitude IS NOT NULL AND own_longitude IS NOT NULL)
SELECT
    s.new_id AS location_id, s.county, s.site_name,
    coalesce(s.own_latitude, d.own_latitude + 0.000034, 0)::DECIMAL(10, 6) AS latitude,
    coalesce(s.own_longitude, d.own_longitude + 0.000134, 0)::DECIMAL(10, 6) AS longitude,
    coalesce(as_int(s.visibility_score), 0) AS visibility_score,
    coalesce(as_int(s.accessibility_score), 0) AS accessibility_score,
    if(s.traffic > 1000, left(s.traffic::VARCHAR, 3)::INTEGER, s.traffic)
        AS estimated_daily_traffic,
    coalesce(as_int(s.parking_capacity), 0) AS parking_capacity,
    s.zoning,
    coalesce(as_money(s.property_size_sqm), 0) AS property_size_sqm,
    s.building_condition,
    coalesce(as_int(s.competition_within_1km), 0) AS competition_within_1km,
    s.complementary_businesses,
    as_date(s.last_survey_date) AS last_survey_date,
    s.data_source
FROM sites AS s
ASOF LEFT JOIN donors AS d ON s.county_key = d.county_key AND s.new_id > d.new_id
