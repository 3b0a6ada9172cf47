SELECT requirement_id,
       trim(regexp_replace(coalesce(requirement_description, ''), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS cleaned,
       cleaned IS DISTINCT FROM requirement_description AS changed
FROM admission_requirements
