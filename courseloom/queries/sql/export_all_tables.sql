SELECT MAP {'universities': 'Universities', 'degree_courses': 'Courses',
            'learning_modules': 'Modules', 'admission_requirements': 'Requirements'}[table_name] AS sheet,
       column_name, position, data_type, row_count,
       row_count - count(cell) AS null_count,
       CASE WHEN data_type = 'string' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM $catalogue_columns LEFT JOIN $catalogue_cells USING (table_name, column_name)
GROUP BY table_name, column_name, position, data_type, row_count
