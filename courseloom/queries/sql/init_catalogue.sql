SELECT table_name, column_name, position, data_type,
       position = 1 AS is_key,
       position = 1 OR column_name IN ('university_name', 'degree_course_name') AS required,
       CASE WHEN position > 1 AND column_name = 'university_id' THEN 'universities'
            WHEN position > 1 AND column_name = 'degree_course_code' THEN 'degree_courses' END AS refers_to,
       if(table_name IN ('universities', 'degree_courses'), row_count, 0) AS row_count
FROM $catalogue_columns
