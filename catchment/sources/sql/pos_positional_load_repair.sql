-- uses: comma_pieces
SELECT
    file_name, line_no,
    p[1] AS transaction_id, p[2] AS transaction_date, p[3] AS store_id, p[4] AS store_county,
    p[5] AS store_format, p[6] AS customer_id, p[7] AS line_item_id, p[8] AS product_id,
    p[9] AS product_name, p[10] AS category, p[11] AS subcategory, p[13] AS unit_price_kes,
    p[14] AS quantity, p[15] AS total_price_kes, p[16] AS discount_kes, p[17] AS final_price_kes,
    p[18] AS payment_method, p[19] AS staff_id, p[20] AS shift, p[21] AS data_source,
    nullif(array_to_string(pieces[22:], ','), '') AS extracted_timestamp,
    len(pieces) <> 22 AS suspect
FROM comma_pieces
WHERE feed = 'pos' AND len(pieces) >= 21
