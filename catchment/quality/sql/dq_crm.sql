-- uses: silver_crm
WITH checked (layer, customer_id, email, phone, county, registered, purchased) AS (
    SELECT 'bronze', customer_id, email, phone, county,
        as_date(registration_date), as_date(last_purchase_date)
    FROM crm_raw
    UNION ALL
    SELECT 'silver', customer_id, email, phone, county, registration_date, last_purchase_date
    FROM silver_crm
)
SELECT
    layer,
    count(*) AS total_records,
    count(DISTINCT customer_id) AS unique_customers,
    total_records - unique_customers AS duplicate_count,
    100 * duplicate_count / total_records AS duplicate_pct,
    count(*) FILTER (is_blank(email)) AS missing_emails,
    count(*) FILTER (is_blank(phone)) AS missing_phones,
    count(*) FILTER (is_blank(county)) AS missing_counties,
    100 * missing_emails / total_records AS email_missing_pct,
    100 * missing_phones / total_records AS phone_missing_pct,
    100 * missing_counties / total_records AS county_missing_pct,
    if(email_missing_pct > 30, 'HIGH', if(email_missing_pct > 10, 'MEDIUM', 'LOW'))
        AS email_severity,
    count(*) - count(registered) AS missing_registration_dates,
    count(*) - count(purchased) AS missing_purchase_dates,
    count(*) FILTER (year(registered) > 2025) AS future_registration_dates,
    count(*) FILTER (year(purchased) > 2025) AS future_purchase_dates,
    count(*) FILTER (purchased < registered) AS purchase_before_registration,
    count(*) FILTER (year(registered) NOT BETWEEN 2020 AND 2025) AS invalid_registration_dates,
    if(invalid_registration_dates > 0, 'HIGH', 'LOW') AS date_severity
FROM checked
GROUP BY layer
