SELECT table_name, row_count,
       count(*) FILTER (position = 1 AND row_count > 0 AND cell IS NULL) AS null_keys,
       count(DISTINCT cell) FILTER (position = 1 AND occurrences > 1) AS repeated_keys,
       count(*) FILTER (column_name IN ('university_name', 'degree_course_name') AND row_count > 0 AND cell IS NULL)
           AS null_values
FROM $catalogue_columns
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, cell) AS occurrences FROM $catalogue_cells)
    USING (table_name, column_name)
GROUP BY table_name, row_count
