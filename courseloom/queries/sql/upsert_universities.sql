WITH offered AS (
    SELECT COLUMNS('^university_'), date_trunc('second', received_at) AS last_updated
    FROM $judged_records
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY university_id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT * FROM universities ANTI JOIN offered USING (university_id)
UNION ALL BY NAME SELECT * FROM offered
