SELECT name_key, count(*) AS estimated_courses, (sum(count(*)) OVER ())::BIGINT AS total_courses
FROM $named_courses
WHERE name_key <> ''
GROUP BY name_key
QUALIFY estimated_courses * 1000 >= total_courses
