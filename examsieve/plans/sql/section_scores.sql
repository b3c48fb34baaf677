-- uses: responses_in_sittings, merged_test_maps
SELECT *, num_attempted / nullif(num_questions, 0) AS perc_attempted,
       raw_correct / nullif(num_questions, 0) AS p_total,
       raw_correct / nullif(num_attempted, 0) AS p_plus
FROM (
    SELECT activity_id, section_title, student_id, template_name, num_questions,
           count(raw_response) AS num_attempted, count(*) - count(raw_response) AS num_omitted,
           sum(coalesce(is_scored, 0))::BIGINT AS num_scored,
           sum(coalesce(item_score, 0)) AS raw_correct
    FROM responses_in_sittings
    JOIN merged_test_maps USING (template_name, section_title)
    GROUP BY ALL
)
