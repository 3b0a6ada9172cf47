SELECT learning_code, degree_course_code,
       m.university_id AS module_university_id, c.university_id AS course_university_id,
       m.university_id IN (SELECT university_id FROM universities) AS module_university_known,
       c.university_id IN (SELECT university_id FROM universities) AS course_university_known
FROM learning_modules m JOIN degree_courses c USING (degree_course_code)
WHERE m.university_id <> c.university_id
