SELECT degree_course_code, rule_set, coalesce(label, 'Other') AS area, priority, keyword
FROM $rule_matches
WHERE place = 1
