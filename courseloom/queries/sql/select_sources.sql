WITH calls AS (
    SELECT request_id,
           CASE WHEN len(source_names) > 0 AND NOT list_contains(source_names, 'all') THEN 'call'
                WHEN config_state = 'loaded' THEN 'config'
                ELSE 'default' END AS chosen_by,
           CASE WHEN chosen_by = 'call' THEN source_names
                WHEN config_state = 'loaded' THEN json_extract_string(config_json, '$.universities[*]') END AS wanted
    FROM run_requests JOIN $resolve_run_requests USING (request_id)
    WHERE config_state <> 'malformed'
)
SELECT request_id, source_name, layout, chosen_by,
       (SELECT count(DISTINCT url) FROM listing_urls l WHERE l.source_name = s.source_name) AS listing_count
FROM calls JOIN site_sources s ON if(chosen_by = 'default', enabled, list_contains(wanted, source_name))
WHERE layout IN ('links', 'cards')
