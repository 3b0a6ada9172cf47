WITH saved AS (
    SELECT update_id,
           row_number() OVER (PARTITION BY degree_course_code ORDER BY saved_at, update_id) = 1
           AND degree_course_code NOT IN (SELECT degree_course_code FROM degree_courses) AS inserts
    FROM $committed_updates
)
SELECT batch_id, max(saved_at) AS saved_at,
       if(count(degree_course_name) < count(*), 'rolled_back', 'committed') AS state,
       count(*) AS rows_offered, count(inserts) AS rows_saved,
       count(*) FILTER (inserts) AS rows_inserted, count(*) FILTER (NOT inserts) AS rows_replaced
FROM (SELECT DISTINCT * FROM course_updates) LEFT JOIN saved USING (update_id)
GROUP BY batch_id
