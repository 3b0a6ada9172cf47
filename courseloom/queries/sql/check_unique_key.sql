WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY degree_course_code, batch_id) AS in_batch,
           struct_pack(*COLUMNS(* EXCLUDE (update_id, batch_id, saved_at))) AS details
    FROM (SELECT DISTINCT * FROM course_updates WHERE degree_course_code IS NOT NULL)
)
SELECT degree_course_code, count(*) AS offers, count(DISTINCT batch_id) AS batches, max(in_batch) AS most_in_one_batch,
       count(DISTINCT details) AS variants, last(update_id ORDER BY saved_at, update_id) AS last_update_id
FROM offers
GROUP BY degree_course_code
HAVING count(*) > 1
