SELECT degree_course_code, count(learning_code) AS modules,
       (sum(learning_cfu) FILTER (learning_cfu > 0))::BIGINT AS credits,
       (sum(learning_hour) FILTER (learning_hour > 0))::BIGINT AS hours,
       count(DISTINCT learning_ref) AS lecturers,
       first(learning_language ORDER BY in_language DESC, learning_language) AS main_language,
       coalesce(max(requirements), 0) AS requirements, coalesce(max(mandatory), 0) AS mandatory_requirements
FROM degree_courses
LEFT JOIN (SELECT *, count(learning_language) OVER (PARTITION BY degree_course_code, learning_language) AS in_language
           FROM learning_modules) USING (degree_course_code)
LEFT JOIN (SELECT degree_course_code, count(*) AS requirements, count(*) FILTER (is_mandatory) AS mandatory
           FROM admission_requirements GROUP BY ALL) USING (degree_course_code)
GROUP BY degree_course_code
