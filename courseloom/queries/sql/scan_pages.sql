SELECT capture_id, url, fetched_at, outcome, length(html) AS html_length FROM $outcomes
