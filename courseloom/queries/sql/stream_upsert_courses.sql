WITH offered AS (
    SELECT * EXCLUDE (update_id, batch_id, saved_at), date_trunc('second', saved_at) AS last_updated
    FROM course_updates
    WHERE degree_course_code IS NOT NULL AND degree_course_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY degree_course_code ORDER BY saved_at DESC, update_id DESC) = 1
)
SELECT * FROM degree_courses ANTI JOIN offered USING (degree_course_code)
UNION ALL BY NAME SELECT * FROM offered
