-- The updates that are saved, each once.
SELECT DISTINCT *
FROM course_updates
WHERE degree_course_code IS NOT NULL
  AND batch_id NOT IN (SELECT batch_id FROM course_updates WHERE degree_course_name IS NULL)
