WITH paced AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER fetches AS pause
    FROM $outcomes
    WHERE host IS NOT NULL
    WINDOW fetches AS (PARTITION BY host ORDER BY fetched_at, capture_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000000) OVER (PARTITION BY host ORDER BY fetched_at, capture_id) AS visit
    FROM paced
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures,
       count(*) FILTER (outcome <> 'good') AS failures, count(*) FILTER (pause < 1000000) AS too_fast
FROM numbered
GROUP BY host, visit
