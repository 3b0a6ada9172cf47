SELECT section, field_values[1] AS record_key, field_values, '2026-01-05T06:30:00' AS export_date
FROM (
    SELECT 'universities' AS section, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS field_values
    FROM (SELECT * REPLACE (date_trunc('second', timezone('UTC', last_updated)) AS last_updated) FROM universities)
    UNION ALL SELECT 'courses', list_value(UNPACK(COLUMNS(*)::VARCHAR))
    FROM (SELECT * REPLACE (date_trunc('second', timezone('UTC', last_updated)) AS last_updated) FROM degree_courses)
    UNION ALL SELECT 'modules', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM learning_modules
    UNION ALL SELECT 'requirements', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM admission_requirements
)
