WITH steps AS (
    SELECT * EXCLUDE (last_updated) FROM degree_courses
    UNION ALL BY NAME SELECT * EXCLUDE (batch_id) FROM $committed_updates
), packed AS (
    SELECT degree_course_code, update_id, saved_at,
           struct_pack(*COLUMNS(* EXCLUDE (degree_course_code, update_id, saved_at))) AS details
    FROM steps
), versions AS (
    SELECT * FROM packed
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY degree_course_code ORDER BY saved_at NULLS FIRST, update_id)
)
SELECT degree_course_code, (row_number() OVER history)::INTEGER AS version_no, update_id,
       saved_at AS valid_from, lead(saved_at) OVER history AS valid_to, details.*
FROM versions
WINDOW history AS (PARTITION BY degree_course_code ORDER BY saved_at NULLS FIRST, update_id)
