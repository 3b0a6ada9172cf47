WITH RECURSIVE contacts AS (
    SELECT university_id, kind,
           upper(replace(trim(regexp_replace(contact, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' '), 'ß', 'ss'))
               AS contact
    FROM universities UNPIVOT (contact FOR kind IN (university_website, university_email, university_phone))
), reach (university_id, reached) AS (
    SELECT university_id, university_id FROM universities
    UNION SELECT reach.university_id, b.university_id
    FROM reach JOIN contacts a ON a.university_id = reached JOIN contacts b USING (kind, contact)
    WHERE contact <> ''
)
SELECT reach.university_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       sum(course_count)::BIGINT AS cluster_courses
FROM reach JOIN $courses_by_university counts ON counts.university_id = reached
GROUP BY reach.university_id
