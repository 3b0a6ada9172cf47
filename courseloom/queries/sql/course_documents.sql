SELECT degree_course_code, degree_course_name,
       (SELECT struct_pack(university_id, university_name, university_city)
        FROM universities u WHERE u.university_id = c.university_id) AS university,
       (SELECT coalesce(list(struct_pack(learning_code, learning_ssd, learning_cfu, learning_hour, semester)
                             ORDER BY learning_code), [])
        FROM learning_modules m WHERE m.degree_course_code = c.degree_course_code) AS modules,
       (SELECT coalesce(list(struct_pack(requirement_id, requirement_type, requirement_description, is_mandatory)
                             ORDER BY requirement_id), [])
        FROM admission_requirements r WHERE r.degree_course_code = c.degree_course_code) AS requirements
FROM degree_courses c
