WITH verdicts AS (
    SELECT 'general' AS rule_list, * FROM $classify_area_general
    UNION ALL SELECT 'social', * FROM $classify_area_social
)
SELECT rule_list, course_area AS stored_area, area AS rule_area, count(*) AS courses,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_list, course_area) AS share
FROM degree_courses JOIN verdicts USING (degree_course_code)
GROUP BY rule_list, course_area, area
