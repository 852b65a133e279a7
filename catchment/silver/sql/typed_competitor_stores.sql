-- One typed row per rival store, whether or not its chain is known.
WITH kept AS (
    SELECT
        *,
        greatest(as_int(store_size_sqm), 0) AS size,
        regexp_replace(estimated_monthly_revenue_kes, 'ksh|,', '', 'gi') AS revenue_text
    FROM competitor_stores_raw AS raw
    WHERE store_id NOT ILIKE '%DUP%'
    QUALIFY row_number() OVER (
        PARTITION BY trimmed(store_id) ORDER BY as_date(last_verified) DESC, raw) = 1
)
SELECT
    trimmed(store_id) AS store_id,
    trimmed(competitor_id) AS competitor_id,
    sentence_case(county) AS county,
    sentence_case(town) AS town,
    if(size > 10000, left(size::VARCHAR, 3)::INTEGER, size) AS store_size_sqm,
    coalesce(trimmed(store_format), 'Standard') AS store_format,
    as_date(opening_date) AS opening_date,
    coalesce(as_money(revenue_text), 0) AS estimated_monthly_revenue_kes,
    least(greatest(coalesce(as_int(estimated_daily_customers), 100), 0), 10000)
        AS estimated_daily_customers,
    least(greatest(coalesce(as_int(location_score), 5), 1), 10) AS location_score,
    CASE
        WHEN lower(parking_available) IN ('yes', 'y', 'true', '1') THEN 'Yes'
        WHEN lower(parking_available) IN ('no', 'n', 'false', '0') THEN 'No'
        ELSE coalesce(parking_available, 'Unknown')
    END AS parking_available,
    CASE
        WHEN lower(has_delivery) IN ('yes', 'y', 'true', '1') THEN 'Yes'
        WHEN lower(has_delivery) IN ('no', 'n', 'false', '0') THEN 'No'
        ELSE coalesce(has_delivery, 'Unknown')
    END AS has_delivery,
    as_date(last_verified) AS last_verified,
    coalesce(trimmed(data_source), 'competitor_stores_raw') AS data_source
FROM kept
