WITH newest AS (
    SELECT * FROM $outcomes QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT degree_course_code, if(url IS NULL, 'no_link', coalesce(outcome, 'unchecked')) AS link_state,
       capture_id, status, fetched_at AS checked_at
FROM (SELECT degree_course_code, nullif(split_part(website_course, '#', 1), '') AS url FROM degree_courses)
LEFT JOIN newest USING (url)
