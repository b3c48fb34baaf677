-- uses: first_exposures
SELECT student_id, count(DISTINCT template_name) AS forms_taken, count(*) AS test_seen,
       count(*) FILTER (attempted) AS test_att, sum(coalesce(item_score, 0)) AS test_correct,
       min(timestamp_created) AS first_test_date, max(timestamp_created) AS last_test_date,
       test_correct / test_seen AS test_p_total, test_correct / nullif(test_att, 0) AS test_p_plus
FROM first_exposures
GROUP BY student_id
