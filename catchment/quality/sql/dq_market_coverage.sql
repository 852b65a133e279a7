-- uses: silver_crm, silver_stores, silver_competitor_stores
WITH ids (layer, kind, county, id) AS (
    SELECT 'bronze', 'customer', county, customer_id FROM crm_raw
    WHERE folded(customer_status) = 'active'
    UNION ALL SELECT 'bronze', 'store', county, store_id FROM stores_raw
    UNION ALL SELECT 'bronze', 'chain', county, competitor_id FROM competitor_stores_raw
    UNION ALL SELECT 'silver', 'customer', county, customer_id FROM silver_crm
    WHERE folded(customer_status) = 'active'
    UNION ALL SELECT 'silver', 'store', county, store_id FROM silver_stores
    UNION ALL SELECT 'silver', 'chain', county, competitor_id FROM silver_competitor_stores
),
markets AS (
    SELECT
        layer,
        count(DISTINCT id) FILTER (kind = 'customer') AS customers,
        count(DISTINCT id) FILTER (kind = 'store') AS stores,
        count(DISTINCT id) FILTER (kind = 'chain') AS chains,
        customers / nullif(stores, 0) AS per_store
    FROM ids
    WHERE kind = 'customer' OR NOT is_blank(county)
    GROUP BY layer, key_of(county)
    HAVING bool_or(kind = 'customer')
)
SELECT
    layer,
    if(bool_or(stores = 0 OR per_store NOT BETWEEN 1000 AND 10000), 'MEDIUM', 'LOW') AS severity,
    count(*) AS counties_with_customers,
    sum(customers)::BIGINT AS total_customers,
    sum(stores)::BIGINT AS total_our_stores,
    sum(chains)::BIGINT AS total_competitor_chains,
    avg(per_store) AS avg_customers_per_store,
    count(*) FILTER (stores = 0) AS markets_without_stores,
    count(*) FILTER (per_store > 10000) AS underserved_markets,
    count(*) FILTER (per_store < 1000) AS overserved_markets
FROM markets
GROUP BY layer
