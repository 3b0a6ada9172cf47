WITH ranks AS (
    SELECT university_id, received_at, university_ranking_world AS world_rank, row_number() OVER history AS place,
           university_ranking_world <> lag(university_ranking_world) OVER history AS moved
    FROM $judged_records
    WHERE verdict = 'accepted' AND university_ranking_world IS NOT NULL
    WINDOW history AS (PARTITION BY university_id ORDER BY received_at, record_id)
)
SELECT university_id, count(*) AS records, arg_min(world_rank, place) AS first_rank,
       arg_max(world_rank, place) AS current_rank, min(world_rank) AS best_rank,
       count(*) FILTER (moved) AS moves, max(received_at) FILTER (moved) AS last_moved_at
FROM ranks
GROUP BY university_id
