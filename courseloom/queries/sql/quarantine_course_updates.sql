WITH judged AS (
    SELECT DISTINCT *, min(update_id) FILTER (degree_course_name IS NULL) OVER (PARTITION BY batch_id) AS culprit
    FROM course_updates
)
SELECT update_id, batch_id, degree_course_code, degree_course_name,
       CASE WHEN degree_course_name IS NULL THEN 'null_name'
            WHEN degree_course_code IS NULL THEN 'null_code'
            ELSE 'batch_rolled_back' END AS reason,
       if(reason = 'batch_rolled_back', culprit, update_id) AS caused_by
FROM judged
WHERE culprit IS NOT NULL OR degree_course_code IS NULL
