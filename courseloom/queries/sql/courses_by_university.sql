SELECT university_id, university_name,
       (SELECT count(*) FROM degree_courses c WHERE c.university_id = u.university_id) AS course_count,
       count(*) OVER (PARTITION BY university_name) - 1 AS namesakes,
       university_id = max(university_id) OVER (PARTITION BY university_name) AS shown_in_report
FROM universities u
