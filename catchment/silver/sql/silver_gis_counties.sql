WITH sized AS (
    SELECT
        *,
        as_int(population_2023)::HUGEINT AS people,
        (as_money(area_sqkm)::DECIMAL(30, 2) * 100)::HUGEINT AS hectares
    FROM gis_counties_raw
)
SELECT
    county_id, county_name,
    coalesce(people, 0)::INTEGER AS population_2023,
    coalesce(as_money(area_sqkm), 0) AS area_sqkm,
    -- Rounded half away from zero in whole numbers, as division gives doubles here.
    coalesce(
        sign(people * hectares)
            * ((abs(people) * 20000 + abs(hectares)) // nullif(2 * abs(hectares), 0)) * 0.01,
        0)::DECIMAL(18, 2) AS population_density_psqkm,
    coalesce(as_rate(poverty_rate), 0.0) AS poverty_rate,
    coalesce(as_rate(unemployment_rate), 0.0) AS unemployment_rate,
    coalesce(as_money(avg_household_income_kes), 0) AS avg_household_income_kes,
    coalesce(as_rate(urbanization_rate), 0.0) AS urbanization_rate,
    coalesce(as_rate(literacy_rate), 0.0) AS literacy_rate,
    least(greatest(coalesce(as_score(road_infrastructure_score), 5.0), 1.0), 10.0)
        AS road_infrastructure_score,
    least(greatest(coalesce(as_score(public_transport_score), 5.0), 1.0), 10.0)
        AS public_transport_score,
    coalesce(as_rate(internet_penetration), 0.0) AS internet_penetration,
    coalesce(as_money(commercial_rent_kes_psqm), 0) AS commercial_rent_kes_psqm,
    coalesce(as_int(business_registration_days), 0) AS business_registration_days,
    least(greatest(coalesce(as_score(security_index), 5.0), 1.0), 10.0) AS security_index,
    coalesce(TRY_CAST(as_money(tourist_arrivals_annual)::DECIMAL(30, 2) * 1000 AS BIGINT), 0)
        AS tourist_arrivals_annual,
    coalesce(as_degrees(latitude), 0.0) AS latitude,
    coalesce(as_degrees(longitude), 0.0) AS longitude,
    major_towns, competitor_counts_json
FROM sized
