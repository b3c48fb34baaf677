-- uses: key_versions, prepare_responses
WITH versions AS (
    SELECT *, count(*) OVER item AS versions, count(DISTINCT correct_answer) OVER item AS key_count
    FROM key_versions
    WINDOW item AS (PARTITION BY content_item_name)
)
SELECT content_item_id, content_item_name, v.correct_answer, last_modified,
       CASE key_count WHEN 0 THEN false WHEN 1 THEN true ELSE is_current END
           AS considered_for_grading,
       count(DISTINCT student_id) AS students
FROM versions v
JOIN prepare_responses USING (content_item_id, content_item_name)
WHERE v.versions > 1
GROUP BY ALL
