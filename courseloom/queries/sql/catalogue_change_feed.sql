WITH winners AS (
    SELECT * FROM $committed_updates
    QUALIFY row_number() OVER (PARTITION BY degree_course_code ORDER BY saved_at DESC, update_id DESC) = 1
), compared AS (
    SELECT w.degree_course_code, update_id, c.degree_course_code IS NULL AS is_new,
           to_json(c) AS stored, to_json(w) AS offered,
           [{'column_name': field, 'old_value': (stored ->> field), 'new_value': (offered ->> field)}
            FOR field IN json_keys(offered)[5:] IF (stored ->> field) IS DISTINCT FROM (offered ->> field)] AS changes
    FROM winners w LEFT JOIN degree_courses c ON c.degree_course_code = w.degree_course_code
)
SELECT degree_course_code, update_id,
       CASE WHEN is_new THEN 'inserted' WHEN len(changes) > 0 THEN 'updated' ELSE 'refreshed' END AS change, changes
FROM compared
