-- The last language known under each repository name.
SELECT full_name, arg_max(language, ingest_pos) AS language FROM repo_metadata WHERE language IS NOT NULL GROUP BY ALL
