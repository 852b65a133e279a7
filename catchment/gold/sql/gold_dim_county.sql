-- uses: silver_gis_counties, county_market_profile
SELECT
    county_id, county_name, population_2023, population_density_psqkm, urbanization_rate,
    poverty_rate, literacy_rate, avg_household_income_kes, COLUMNS('^latest_'),
    road_infrastructure_score, internet_penetration, public_transport_score,
    commercial_rent_kes_psqm, business_registration_days, security_index,
    total_customers, avg_customer_value_score, high_value_customer_ratio, churn_risk_ratio,
    store_count, competitor_density, store_density, market_saturation,
    (4 * road_infrastructure_score + 3 * (internet_penetration + public_transport_score))::DOUBLE
        AS infrastructure_score,
    list_avg([
        population_density_psqkm / 50, urbanization_rate,
        least(avg_household_income_kes / 2000, 100), avg_customer_value_score])
        AS market_attractiveness_score,
    0.6 * infrastructure_score + 0.4 * urbanization_rate AS expansion_readiness_score,
    latest_inflation_rate + 0.6 * latest_unemployment_rate + 20 * churn_risk_ratio AS risk_score,
    0.4 * (market_attractiveness_score + expansion_readiness_score) - 0.2 * risk_score
        AS final_location_score,
    CASE
        WHEN round(market_attractiveness_score, 11) > 70 THEN 'High'
        WHEN round(market_attractiveness_score, 11) >= 40 THEN 'Medium' ELSE 'Low'
    END AS expansion_priority,
    (avg_household_income_kes >= 80000 AND high_value_customer_ratio >= 0.25
        AND market_saturation < 3)::INTEGER AS premium_store_viable,
    ((latest_inflation_rate > 10 OR latest_unemployment_rate > 12) IS TRUE)::INTEGER AS risk_flag,
    latitude, longitude, major_towns
FROM silver_gis_counties JOIN county_market_profile USING (county_id, county_name)
