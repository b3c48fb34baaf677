-- uses: newest_pulled_responses
SELECT activity_id, pull_id, count(*) AS records, sum(coalesce(item_score, 0)) AS total_score
FROM newest_pulled_responses
GROUP BY activity_id, pull_id
