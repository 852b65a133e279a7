-- Every delivered data line cut at all of its commas, empty pieces being null in `p`.
SELECT
    file_name, line_no, feed,
    string_split(regexp_replace(line_text, '\r$', ''), ',') AS pieces,
    [nullif(piece, '') FOR piece IN pieces] AS p
FROM csv_drop_lines
WHERE line_no > 1
