SELECT host, timezone('UTC', fetched_at)::DATE AS fetch_day, count(*) AS captures,
       count(*) FILTER (outcome = 'good') AS good, count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'no_response') AS no_responses, count(*) FILTER (outcome = 'blank') AS blanks,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM $outcomes
GROUP BY ALL
