WITH phrases (phrase, needle) AS (
    VALUES ('data science', 'DATA SCIENCE'), ('finance', 'FINANCE'), ('straße', 'STRASSE'),
           ('c++', 'C++'), ('économie', 'ÉCONOMIE')
)
SELECT phrase, degree_course_code, degree_course_name, university_name
FROM $named_courses JOIN phrases ON contains(name_key, needle) LEFT JOIN universities USING (university_id)
