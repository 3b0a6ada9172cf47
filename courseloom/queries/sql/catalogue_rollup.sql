SELECT grouping(university_region, course_area, degree_course_type)::INTEGER AS totalled,
       university_region, course_area, degree_course_type, count(*) AS courses,
       count(DISTINCT u.university_id) AS universities, avg(degree_course_period_years) AS mean_years
FROM degree_courses c LEFT JOIN universities u ON u.university_id = c.university_id
GROUP BY CUBE (university_region, course_area, degree_course_type)
HAVING count(*) > 0
