-- uses: clean_responses, cleaning_funnel, item_version_audit, item_change_flags, item_list_coverage, item_sample_sizes, score_frequencies, response_frequencies
-- Every kept sitting has attempts under these rules, so no student is left out of any table.
SELECT 'cleaning_funnel' AS table_name, count(*) AS row_count FROM cleaning_funnel
UNION ALL SELECT 'item_version_audit', count(*) FROM item_version_audit
UNION ALL SELECT 'item_change_flags', count(*) FROM item_change_flags
UNION ALL SELECT 'item_sample_sizes', count(*) FROM item_sample_sizes
UNION ALL SELECT 'score_frequencies', count(*) FROM score_frequencies
UNION ALL SELECT 'response_frequencies', count(*) FROM response_frequencies
UNION ALL SELECT 'matched_items', count(*) FROM item_list_coverage WHERE matched
UNION ALL SELECT 'unmatched_items', count(*) FROM item_list_coverage WHERE NOT matched
UNION ALL
SELECT 'no_response_students', count(*)
FROM (SELECT student_id FROM clean_responses GROUP BY ALL HAVING NOT bool_or(attempted))
UNION ALL
SELECT 'status_violations', count(*)
FROM clean_responses
WHERE (item_status = 'responded' AND (response IS NULL OR item_score IS NULL OR NOT attempted))
   OR (item_status = 'not-reached' AND (response IS NOT NULL OR item_score IS NOT NULL OR attempted))
   OR (item_status = 'omitted' AND (response <> '0' OR attempted OR item_score = 1))
