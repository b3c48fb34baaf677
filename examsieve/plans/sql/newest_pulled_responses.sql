-- uses: load_response_extract
SELECT * FROM load_response_extract QUALIFY pull_id = max(pull_id) OVER (PARTITION BY activity_id)
