SELECT university_id, university_name, university_region,
       degree_course_code, degree_course_name, degree_course_type, course_area, website_course
FROM universities LEFT JOIN degree_courses USING (university_id)
