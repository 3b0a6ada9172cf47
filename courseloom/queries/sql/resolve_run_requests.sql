SELECT request_id,
       CASE WHEN config_json IS NULL THEN 'default'
            WHEN NOT json_valid(config_json) THEN 'malformed'
            WHEN json_type(config_json) = 'OBJECT' THEN 'loaded'
            ELSE 'malformed' END AS config_state,
       CASE WHEN config_state = 'malformed' THEN []
            WHEN show_stats AND export_format IS NULL AND NOT no_scrape THEN [if(clean_first, 'reset', 'open'), 'stats']
            ELSE [if(clean_first, 'reset', 'open')] || if(show_stats, ['stats'], []) || if(no_scrape, [], ['ingest'])
                 || CASE WHEN export_format = 'all' THEN ['export_json', 'export_csv', 'export_excel']
                         WHEN export_format IN ('json', 'csv', 'excel') THEN ['export_' || export_format]
                         ELSE [] END
                 || ['stats'] END AS actions
FROM run_requests
