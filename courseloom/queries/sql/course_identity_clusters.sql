WITH RECURSIVE courses AS (SELECT *, nullif(website_course, website_university) AS link FROM $named_courses),
ties (code, other) AS (
    SELECT a.degree_course_code, b.degree_course_code
    FROM courses a JOIN courses b USING (university_id, name_key) WHERE name_key <> ''
    UNION SELECT a.degree_course_code, b.degree_course_code
    FROM courses a JOIN courses b USING (university_id, link) WHERE link <> ''
), reach (code, reached) AS (
    SELECT degree_course_code, degree_course_code FROM degree_courses
    UNION SELECT reach.code, other FROM reach JOIN ties ON ties.code = reached
)
SELECT code AS degree_course_code, min(reached) AS cluster_code, count(*) AS cluster_size,
       last(reached ORDER BY last_updated, reached) AS current_code
FROM reach JOIN degree_courses c ON c.degree_course_code = reached
GROUP BY code
