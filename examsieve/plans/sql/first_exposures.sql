-- uses: clean_responses
SELECT *, item_status IS DISTINCT FROM 'not-reached' AS seen
FROM clean_responses
WHERE NOT repeat_omitted
