-- uses: silver_stores, county_rivals
SELECT
    county_key, own_stores,
    coalesce(chains, 0) AS rival_chains,
    rival_revenue AS rival_revenue_kes,
    rival_chains / (own_stores + 0.1) AS competition_ratio
FROM (SELECT key_of(county) AS county_key, count(*) AS own_stores FROM silver_stores GROUP BY ALL)
LEFT JOIN county_rivals USING (county_key)
