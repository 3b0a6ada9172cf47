SELECT course_area, count(*) FILTER (NOT is_after) AS courses_before, count(*) FILTER (is_after) AS courses_after
FROM (SELECT course_area, false AS is_after FROM degree_courses
      UNION ALL SELECT course_area, true FROM $stream_upsert_courses)
GROUP BY course_area
