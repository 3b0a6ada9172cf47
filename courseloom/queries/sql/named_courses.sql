-- The courses with their names upper-cased, cleaned, and both. DuckDB's upper() expands no letter by itself.
SELECT *,
       upper(list_reduce(['ß', 'ﬀ', 'ﬁ', 'ﬂ', 'ﬃ', 'ﬄ'],
           lambda name, letter: replace(name, letter,
               MAP {'ß': 'ss', 'ﬀ': 'ff', 'ﬁ': 'fi', 'ﬂ': 'fl', 'ﬃ': 'ffi', 'ﬄ': 'ffl'}[letter]),
           degree_course_name)) AS upper_name,
       trim(regexp_replace(degree_course_name, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS cleaned_name,
       trim(regexp_replace(upper_name, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS name_key
FROM degree_courses
