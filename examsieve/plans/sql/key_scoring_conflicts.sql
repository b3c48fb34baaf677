-- uses: distinct_responses, prepare_content, canonical_spellings
-- A prepared key is a delivered one as it is, stripped, or sorted.
WITH key_spellings AS (
    SELECT spelling AS correct_answer, sorted, ordered FROM canonical_spellings
    UNION
    SELECT regexp_replace(spelling, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), sorted, ordered
    FROM canonical_spellings
    UNION
    SELECT sorted, sorted, sorted FROM canonical_spellings
),
judged AS (
    SELECT c.content_item_id, c.content_item_name, correct_answer,
           if(interaction_type = 'order-interaction', given.ordered = declared.ordered,
              given.sorted = declared.sorted) AS is_key,
           item_score >= max_points AS has_full_points
    FROM distinct_responses r
    SEMI JOIN activities a
      ON a.student_id = r.student_id AND a.activity_id = r.activity_id
     AND a.history_db_id IS NOT DISTINCT FROM r.history_db_id
    JOIN prepare_content c ON c.content_item_id = r.content_item_id AND c.content_item_name = item
    JOIN canonical_spellings given ON given.spelling = raw_response
    JOIN key_spellings declared USING (correct_answer)
    WHERE max_points > 0 AND correct_answer IS NOT NULL AND item_score IS NOT NULL
)
SELECT content_item_id, content_item_name, correct_answer, count(*) AS answers,
       count(*) FILTER (is_key AND NOT has_full_points) AS denied,
       count(*) FILTER (has_full_points AND NOT is_key) AS granted,
       avg((is_key <> has_full_points)::INT) AS conflict_share
FROM judged
GROUP BY content_item_id, content_item_name, correct_answer
HAVING bool_or(is_key <> has_full_points)
