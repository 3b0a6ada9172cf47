-- Every capture once, with how its fetch went and its host.
SELECT DISTINCT *,
       CASE WHEN status >= 400 THEN 'http_error'
            WHEN html IS NULL THEN 'no_response'
            WHEN regexp_full_match(html, '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'blank'
            ELSE 'good' END AS outcome,
       CASE WHEN contains(url, '://') THEN regexp_extract(url, '://([^/?#]*)', 1) END AS host
FROM page_captures
