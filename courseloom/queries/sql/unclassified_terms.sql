WITH terms AS (
    SELECT university_id, unnest(list_distinct(regexp_extract_all(upper_name, '[\pL\pM]{4,}'))) AS term
    FROM $named_courses
    JOIN $classify_area_general general USING (degree_course_code)
    JOIN $classify_area_social social USING (degree_course_code)
    WHERE general.area = 'Other' AND social.area = 'Other'
)
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INTEGER AS term_rank,
       count(*) AS courses, count(DISTINCT university_id) AS universities
FROM terms
GROUP BY term
QUALIFY term_rank <= 100
