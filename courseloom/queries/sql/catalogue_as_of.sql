WITH saved AS (SELECT *, saved_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS is_later FROM $committed_updates),
offered AS (
    SELECT * EXCLUDE (update_id, batch_id, saved_at, is_later), date_trunc('second', saved_at) AS last_updated
    FROM saved
    WHERE NOT is_later
    QUALIFY row_number() OVER (PARTITION BY degree_course_code ORDER BY saved_at DESC, update_id DESC) = 1
)
SELECT *, degree_course_code IN (SELECT degree_course_code FROM saved WHERE is_later) AS replaced_later
FROM (SELECT * FROM degree_courses ANTI JOIN offered USING (degree_course_code) UNION ALL BY NAME SELECT * FROM offered)
