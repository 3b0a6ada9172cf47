SELECT 'universities' AS metric, NULL::VARCHAR AS label, count(*) AS value FROM universities
UNION ALL SELECT 'courses', NULL, count(*) FROM degree_courses
UNION ALL SELECT 'by_university', university_name, course_count FROM $courses_by_university WHERE shown_in_report
UNION ALL SELECT 'by_area', course_area, count(*) FROM degree_courses GROUP BY course_area
