WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, capture_id) AS place FROM $outcomes
)
SELECT source_name, url, count(capture_id) AS captures, max(fetched_at) AS last_fetched_at,
       arg_max(capture_id, place) FILTER (outcome = 'good') AS last_good_id,
       max(fetched_at) FILTER (outcome = 'good') AS last_good_at,
       count(capture_id) - coalesce(max(place) FILTER (outcome = 'good'), 0) AS failures_since
FROM (SELECT DISTINCT source_name, url FROM listing_urls) LEFT JOIN numbered USING (url)
GROUP BY source_name, url
