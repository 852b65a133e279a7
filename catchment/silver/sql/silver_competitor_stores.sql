-- uses: typed_competitor_stores, silver_competitors
SELECT * FROM typed_competitor_stores SEMI JOIN silver_competitors USING (competitor_id)
