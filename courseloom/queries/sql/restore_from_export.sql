SELECT * REPLACE (date_trunc('second', last_updated) AS last_updated),
       (SELECT count(*) FROM learning_modules m WHERE m.degree_course_code = c.degree_course_code) AS modules,
       (SELECT count(*) FROM admission_requirements r WHERE r.degree_course_code = c.degree_course_code) AS requirements
FROM degree_courses c
