-- The subject areas of social-science schools, in order of precedence.
SELECT degree_course_code,
       CASE WHEN regexp_matches(upper_name, 'ECONOMICS|ECONOMETRICS|ECONOMIC') THEN 'Economics'
            WHEN regexp_matches(upper_name, 'FINANCE|ACCOUNTING|ACTUARIAL') THEN 'Finance'
            WHEN regexp_matches(upper_name, 'POLITICS|GOVERNMENT|INTERNATIONAL RELATIONS') THEN 'Politics'
            WHEN regexp_matches(upper_name, 'SOCIOLOGY|ANTHROPOLOGY|SOCIAL') THEN 'Social Sciences'
            WHEN regexp_matches(upper_name, 'MANAGEMENT|BUSINESS') THEN 'Management'
            WHEN regexp_matches(upper_name, 'DATA|STATISTICS') THEN 'Data Science'
            WHEN regexp_matches(upper_name, 'LAW|LEGAL') THEN 'Law'
            ELSE 'Other' END AS area
FROM $named_courses
