-- uses: rebuild_responses
SELECT * FROM rebuild_responses
