-- Every university record once, with its fields and its verdict.
WITH parsed AS (
    SELECT DISTINCT record_id, received_at,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM university_records
)
SELECT record_id, received_at,
       doc ->> 'university_id' AS university_id,
       doc ->> 'university_name' AS university_name,
       doc ->> 'university_city' AS university_city,
       doc ->> 'university_region' AS university_region,
       doc ->> 'university_website' AS university_website,
       doc ->> 'university_email' AS university_email,
       doc ->> 'university_phone' AS university_phone,
       CASE WHEN regexp_full_match((doc -> 'university_ranking_national')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(doc ->> 'university_ranking_national' AS BIGINT) END AS university_ranking_national,
       CASE WHEN regexp_full_match((doc -> 'university_ranking_world')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(doc ->> 'university_ranking_world' AS BIGINT) END AS university_ranking_world,
       list_filter(['university_id', 'university_name', 'university_city', 'university_region', 'university_website'],
                   lambda field: NOT list_contains(json_keys(doc), field)) AS missing_fields,
       list_filter([CASE WHEN (doc ->> 'university_ranking_national') IS NOT NULL
                          AND university_ranking_national IS NULL THEN 'university_ranking_national' END,
                    CASE WHEN (doc ->> 'university_ranking_world') IS NOT NULL
                          AND university_ranking_world IS NULL THEN 'university_ranking_world' END],
                   lambda field: field IS NOT NULL) AS unreadable_fields,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN len(missing_fields) > 0 THEN 'missing_field'
            WHEN university_name IS NULL THEN 'null_name'
            WHEN university_id IS NULL THEN 'null_id'
            ELSE 'accepted' END AS verdict
FROM parsed
