SELECT degree_course_code,
       CASE WHEN regexp_matches(degree_course_name, 'BSc|BA') THEN 'Bachelor''s Degree'
            WHEN regexp_matches(degree_course_name, 'MSc|MA') THEN 'Master''s Degree'
            ELSE 'Other' END AS level,
       if(level = 'Bachelor''s Degree', 3, 1)::BIGINT AS years,
       level IS NOT DISTINCT FROM degree_course_type AS agrees
FROM degree_courses
