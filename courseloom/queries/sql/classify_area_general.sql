-- The subject areas of general universities, in order of precedence.
SELECT degree_course_code,
       CASE WHEN regexp_matches(upper_name, 'ENGINEERING|COMPUTER|ELECTRONIC|MECHANICAL') THEN 'Engineering'
            WHEN regexp_matches(upper_name, 'MEDICINE|MEDICAL|HEALTH|PHARMACEUTICAL') THEN 'Medicine'
            WHEN regexp_matches(upper_name, 'ECONOMICS|BUSINESS|FINANCE|MANAGEMENT') THEN 'Economics'
            WHEN regexp_matches(upper_name, 'PHYSICS|CHEMISTRY|BIOLOGY|MATHEMATICS') THEN 'Sciences'
            WHEN regexp_matches(upper_name, 'HISTORY|PHILOSOPHY|LITERATURE|LANGUAGES') THEN 'Humanities'
            WHEN regexp_matches(upper_name, 'LAW|LEGAL|JURIDICAL') THEN 'Law'
            ELSE 'Other' END AS area
FROM $named_courses
