-- Every value of the four catalogue tables, as text.
SELECT 'universities' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM universities)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'degree_courses', * FROM (SELECT COLUMNS(*)::VARCHAR FROM degree_courses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'learning_modules', * FROM (SELECT COLUMNS(*)::VARCHAR FROM learning_modules)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'admission_requirements', * FROM (SELECT COLUMNS(*)::VARCHAR FROM admission_requirements)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
