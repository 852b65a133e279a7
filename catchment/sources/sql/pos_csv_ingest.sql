WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') || ',' AS text
    FROM csv_drop_lines
    WHERE feed = 'pos'
),
parsed AS (
    SELECT
        file_name, line_no,
        line_no > 1 AND regexp_full_match(text, '(("([^"]|"")*"|[^",]*),){22}') AS good,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(text, '("([^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        fields[17] AS price
    FROM lines
)
SELECT
    file_name,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (good) AS good_lines,
    data_lines - good_lines AS quarantined_lines,
    count(DISTINCT fields[1]) FILTER (good) AS transactions,
    count(DISTINCT fields[9]) FILTER (good) AS product_names,
    coalesce(sum(as_money(price)) FILTER (good), 0) AS revenue_kes
FROM parsed
GROUP BY file_name
