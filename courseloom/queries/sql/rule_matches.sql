-- Every course with each rule of its set that matches it, or with none, and the rule's place among them.
WITH chosen AS (
    SELECT university_id, rule_set FROM site_sources
    QUALIFY row_number() OVER (PARTITION BY university_id ORDER BY source_name DESC) = 1
)
SELECT degree_course_code, chosen.rule_set, priority, label, keyword,
       row_number() OVER ranked AS place, first_value(label) OVER ranked AS winning_label
FROM $named_courses
LEFT JOIN chosen USING (university_id)
LEFT JOIN (SELECT DISTINCT * FROM area_rules) AS rules
       ON rules.rule_set = chosen.rule_set AND contains(upper_name, upper(replace(keyword, 'ß', 'ss')))
WINDOW ranked AS (PARTITION BY degree_course_code ORDER BY priority, label, keyword)
