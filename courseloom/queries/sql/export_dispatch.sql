WITH sheets (sheet, row_count) AS (
    SELECT 'Universities', count(*) FROM universities
    UNION ALL SELECT 'Courses', count(*) FROM degree_courses
    UNION ALL SELECT 'Modules', count(*) FROM learning_modules
    UNION ALL SELECT 'Requirements', count(*) FROM admission_requirements
)
SELECT 'json/university_data_20260105_063000' AS target, lower(sheet) AS data_set, 'json' AS format, row_count
FROM sheets
UNION ALL SELECT 'excel/university_data_20260105_063000', sheet, 'excel', row_count FROM sheets
UNION ALL SELECT unnest(['csv/20260105_063000', 'csv/20260105_184510']), lower(sheet), 'csv', row_count
FROM sheets WHERE sheet IN ('Universities', 'Courses')
