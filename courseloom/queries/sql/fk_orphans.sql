WITH links (child_table, child_key, column_name, parent_table, missing_value) AS (
    SELECT 'degree_courses', degree_course_code, 'university_id', 'universities', university_id FROM degree_courses
    UNION ALL SELECT 'learning_modules', learning_code, 'university_id', 'universities', university_id
    FROM learning_modules
    UNION ALL SELECT 'learning_modules', learning_code, 'degree_course_code', 'degree_courses', degree_course_code
    FROM learning_modules
    UNION ALL SELECT 'admission_requirements', requirement_id, 'degree_course_code', 'degree_courses', degree_course_code
    FROM admission_requirements
), parents (parent_table, missing_value) AS (
    SELECT 'universities', university_id FROM universities
    UNION ALL SELECT 'degree_courses', degree_course_code FROM degree_courses
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_value) WHERE missing_value IS NOT NULL
