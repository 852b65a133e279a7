-- Every customer row that isn't dropped: typed, with its place among the rows of its id.
SELECT
    * REPLACE (
        coalesce(phone, 'unknown') AS phone,
        coalesce(email, 'email@unknown') AS email,
        as_date(registration_date) AS registration_date,
        as_date(last_purchase_date) AS last_purchase_date,
        coalesce(as_int(purchase_frequency_monthly), 0) AS purchase_frequency_monthly,
        coalesce(as_money(avg_transaction_value_kes), 0) AS avg_transaction_value_kes,
        coalesce(as_money(lifetime_value_kes), 0) AS lifetime_value_kes,
        coalesce(as_score(feedback_score), 0.0) AS feedback_score,
        as_date(extracted_date) AS extracted_date,
        as_int(record_version) AS record_version),
    (first_name IS NULL OR last_name IS NULL
        OR as_score(feedback_score) NOT BETWEEN 0 AND 10
        OR as_int(purchase_frequency_monthly) < 0) IS TRUE AS quarantined,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY as_date(registration_date) DESC, as_int(record_version) DESC, raw) AS place
FROM crm_raw AS raw
WHERE customer_id NOT ILIKE '%DUP'
