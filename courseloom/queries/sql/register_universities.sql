WITH offered AS (
    SELECT COLUMNS('^university_'), TIMESTAMPTZ '2026-01-05 06:30:00+00' AS last_updated
    FROM site_sources
    WHERE enabled AND layout IN ('links', 'cards') AND university_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY university_id ORDER BY source_name DESC) = 1
)
SELECT * FROM universities ANTI JOIN offered USING (university_id)
UNION ALL BY NAME SELECT * FROM offered
