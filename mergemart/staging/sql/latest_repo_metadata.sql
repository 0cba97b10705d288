-- The last description fetched under each repository name.
SELECT * FROM typed_repo_metadata QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY ingest_pos DESC) = 1
