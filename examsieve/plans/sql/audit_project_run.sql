-- uses: rescored_responses, item_list_coverage
WITH responses AS (
    SELECT * EXCLUDE (item)
    FROM rescored_responses
    WHERE raw_response IS NOT NULL AND item_section_position IS NOT NULL
),
audited AS (
    SELECT *, coalesce(item_status, 'omitted') NOT IN ('omitted', 'not-reached') AS has_value
    FROM ({{clean_responses}})
    WHERE content_item_name IN (SELECT content_item_name FROM item_list_coverage)
       OR NOT EXISTS (FROM item_list_coverage)
    QUALIFY bool_or(attempted) OVER (PARTITION BY student_id)
),
counted AS (
    SELECT content_item_name, count(*) FILTER (attempted) AS attempts,
           count(DISTINCT (student_id, item_score, item_status))
               FILTER (has_value AND item_score IS NOT NULL) AS scores,
           count(DISTINCT (student_id, item_score, item_status))
               FILTER (coalesce(item_status, 'omitted') = 'omitted') AS omissions,
           count(DISTINCT response) FILTER (has_value) AS answers,
           count(*) FILTER (CASE item_status
               WHEN 'responded' THEN response IS NULL OR item_score IS NULL OR NOT attempted
               WHEN 'not-reached' THEN response IS NOT NULL OR item_score IS NOT NULL OR attempted
               WHEN 'omitted' THEN response <> '0' OR attempted OR item_score = 1 END) AS faults
    FROM audited
    GROUP BY content_item_name
),
sized AS (
    FROM counted
    JOIN (
        SELECT content_item_name, count(DISTINCT student_id) AS initial_count
        FROM ({{prepare_responses}})
        GROUP BY ALL
    ) USING (content_item_name)
)
SELECT content_item_name, coalesce(matched, true) AS matched, initial_count,
       coalesce(attempts, 0) AS after_cleaning, coalesce(scores, 0) AS scored,
       coalesce(omissions, 0) AS omitted, coalesce(answers, 0) AS distinct_answers,
       coalesce(faults, 0) AS violations, coalesce(revisions, 0) AS audited_versions
FROM item_list_coverage
FULL JOIN sized USING (content_item_name)
LEFT JOIN (
    SELECT content_item_name, count(*) AS revisions FROM ({{item_version_audit}}) GROUP BY ALL
) USING (content_item_name)
