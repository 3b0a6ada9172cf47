WITH judged AS (
    SELECT *, coalesce(course_area, 'Other') = 'Other' AND area <> 'Other' AS backfilled
    FROM degree_courses JOIN $classify_by_rules_table USING (degree_course_code)
)
SELECT degree_course_code, course_area AS previous_area, if(backfilled, area, course_area) AS course_area,
       if(backfilled, TIMESTAMPTZ '2026-01-05 06:30:00+00', last_updated) AS last_updated, backfilled
FROM judged
