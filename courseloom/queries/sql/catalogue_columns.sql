-- The columns of the four catalogue tables, with their tables' sizes.
WITH sizes (table_name, row_count) AS (
    SELECT 'universities', count(*) FROM universities
    UNION ALL SELECT 'degree_courses', count(*) FROM degree_courses
    UNION ALL SELECT 'learning_modules', count(*) FROM learning_modules
    UNION ALL SELECT 'admission_requirements', count(*) FROM admission_requirements
)
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
       replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type, row_count
FROM information_schema.columns JOIN sizes USING (table_name)
