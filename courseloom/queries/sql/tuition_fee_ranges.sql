-- DuckDB's patterns cannot look ahead, so the end of every run of digits is marked with a ";" first.
WITH found AS (
    SELECT degree_course_code, tuition_fees,
           [replace(replace(regexp_replace(amount, '[.,](\d{3});', '\1', 'g'), ';', ''), ',', '.')::DOUBLE
            FOR amount IN regexp_extract_all(regexp_replace(coalesce(tuition_fees, ''), '\d+', '\0;', 'g'),
                                             '\d+;([.,]\d{3};)*([.,]\d{1,2};)?')] AS fees
    FROM degree_courses
)
SELECT degree_course_code,
       MAP {'€': 'EUR', '£': 'GBP', '$': 'USD'}[regexp_extract(tuition_fees, '[€£$]')] AS currency,
       len(fees)::INTEGER AS amounts, list_min(fees) AS fee_min, list_max(fees) AS fee_max
FROM found
