WITH numbered AS (
    SELECT *, row_number() OVER fetches AS place, lead(fetched_at) OVER fetches AS next_at,
           row_number() OVER (PARTITION BY url, outcome = 'good' ORDER BY fetched_at, capture_id) AS place_in_kind
    FROM $outcomes
    WINDOW fetches AS (PARTITION BY url ORDER BY fetched_at, capture_id)
)
SELECT first(capture_id ORDER BY place) AS first_capture_id, url, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, last(status ORDER BY place) AS last_status,
       count(*) AS failures, last(next_at ORDER BY place) AS recovered_at
FROM numbered
WHERE outcome <> 'good'
GROUP BY url, place - place_in_kind
