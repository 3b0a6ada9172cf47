WITH cells AS (
    SELECT *, trim(regexp_replace(cell, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS cleaned FROM $catalogue_cells
)
SELECT table_name, column_name, row_count,
       row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (cleaned = '') AS blank_count,
       count(*) FILTER (cleaned <> cell) AS untidy_count
FROM $catalogue_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
