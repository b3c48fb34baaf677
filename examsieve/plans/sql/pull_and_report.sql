-- uses: pull_extract, select_cohort
WITH pulled_sittings AS (
    SELECT * REPLACE (nullif(template_name, '') AS template_name)
    FROM activities
    WHERE activity_id IN (SELECT activity_id FROM select_cohort)
),
pulled_content AS (
    SELECT * REPLACE (nullif(interaction_tag, '') AS interaction_tag,
                      nullif(correct_answer, '') AS correct_answer)
    FROM content_info
    WHERE lower(content_item_name) IN (SELECT lower(content_item_name) FROM pull_extract)
)
FROM (
    WITH responses AS (FROM pull_extract),
         activities AS (FROM pulled_sittings),
         content_info AS (FROM pulled_content)
    FROM ({{item_statistics}})
)
