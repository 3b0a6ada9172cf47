SELECT CASE WHEN university_ranking_world >= 1 THEN (university_ranking_world - 1) // 100 * 100 + 1 END AS band_start,
       currency, degree_course_type, count(*) AS courses, count(DISTINCT university_id) AS universities,
       avg(fee_min) AS mean_fee, median(fee_min) AS median_fee
FROM degree_courses JOIN $tuition_fee_ranges USING (degree_course_code) JOIN universities USING (university_id)
WHERE currency IS NOT NULL AND fee_min IS NOT NULL
GROUP BY ALL
