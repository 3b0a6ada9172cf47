WITH kept AS (
    SELECT table_name, row_count, list(column_name ORDER BY position) AS column_names
    FROM $catalogue_columns GROUP BY ALL
)
SELECT 'backup_20260105_063000' AS state_name, kept.*, min(cell) AS least_key, max(cell) AS greatest_key
FROM kept LEFT JOIN $catalogue_cells cells ON cells.table_name = kept.table_name AND column_name = column_names[1]
GROUP BY ALL
UNION ALL SELECT 'current', table_name, 0, column_names, NULL, NULL FROM kept
