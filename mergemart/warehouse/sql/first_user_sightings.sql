-- The first mention of each login.
SELECT * FROM user_sightings QUALIFY row_number() OVER (PARTITION BY login ORDER BY turn, ingest_pos) = 1
