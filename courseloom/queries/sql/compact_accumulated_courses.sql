WITH children AS (SELECT degree_course_code, modules, requirements FROM $restore_from_export)
SELECT first(degree_course_code ORDER BY last_updated DESC, degree_course_code DESC) AS degree_course_code,
       count(*) AS copies, min(last_updated) AS first_stored_at,
       sum(modules)::BIGINT AS modules, sum(requirements)::BIGINT AS requirements
FROM $named_courses JOIN children USING (degree_course_code)
GROUP BY university_id, degree_course_type, website_course, cleaned_name
