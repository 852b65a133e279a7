WITH tested (table_name, rules) AS (
    SELECT 'pos_raw', MAP {
        'primary_key': count(line_item_id) OVER (PARTITION BY line_item_id) <> 1,
        'not_null': as_time(transaction_date) IS NULL,
        'range': as_int(quantity) < 0 OR as_money(unit_price_kes) < 0
            OR as_money(final_price_kes) < 0,
        'discount': as_money(discount_kes) < 0
            OR as_money(discount_kes) > as_money(total_price_kes)}
    FROM pos_raw
    UNION ALL
    SELECT 'crm_raw', MAP {
        'primary_key': count(customer_id) OVER (PARTITION BY customer_id) <> 1,
        'not_null': first_name IS NULL OR last_name IS NULL,
        'range': as_score(feedback_score) NOT BETWEEN 0 AND 10
            OR as_int(purchase_frequency_monthly) < 0}
    FROM crm_raw
    UNION ALL
    SELECT 'stores_raw', MAP {
        'primary_key': count(store_id) OVER (PARTITION BY store_id) <> 1,
        'range': as_int(size_sqm) <= 0}
    FROM stores_raw
    UNION ALL
    SELECT 'gis_counties_raw', MAP {
        'primary_key': count(county_id) OVER (PARTITION BY county_id) <> 1,
        'range': as_score(road_infrastructure_score) NOT BETWEEN 1 AND 10
            OR as_score(public_transport_score) NOT BETWEEN 1 AND 10
            OR as_score(security_index) NOT BETWEEN 1 AND 10}
    FROM gis_counties_raw
    UNION ALL
    SELECT 'gis_locations_raw', MAP {
        'primary_key': count(location_id) OVER (PARTITION BY location_id) <> 1}
    FROM gis_locations_raw
    UNION ALL
    SELECT 'competitor_stores_raw', MAP {
        'primary_key': count(store_id) OVER (PARTITION BY store_id) <> 1,
        'range': as_int(location_score) NOT BETWEEN 1 AND 10,
        'foreign_key': competitor_id IS NOT NULL
            AND competitor_id NOT IN (SELECT competitor_id FROM competitors_raw)}
    FROM competitor_stores_raw
    UNION ALL
    SELECT 'competitors_raw', MAP {
        'primary_key': count(competitor_id) OVER (PARTITION BY competitor_id) <> 1}
    FROM competitors_raw
)
SELECT table_name, rule, count(*) AS rows_checked, count(*) FILTER (broken) AS violations
FROM (
    SELECT table_name, unnest(map_keys(rules)) AS rule, unnest(map_values(rules)) AS broken
    FROM tested
)
GROUP BY ALL
