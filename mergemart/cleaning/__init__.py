"""Parse and deduplicate raw extracted records into one typed row per pull request and per review."""
