SELECT course_area,
       (row_number() OVER (PARTITION BY course_area ORDER BY count(DISTINCT name_key) DESC,
                           university_ranking_world NULLS LAST, university_id))::INTEGER AS place,
       university_id, university_name, count(DISTINCT name_key) AS distinct_courses
FROM $named_courses JOIN universities USING (university_id)
WHERE course_area IS NOT NULL AND name_key <> ''
GROUP BY course_area, university_id, university_name, university_ranking_world
QUALIFY place <= 10
