SELECT DISTINCT capture_id, url, fetched_at, outcome, source_name, tag FROM $outcomes JOIN listing_urls USING (url)
