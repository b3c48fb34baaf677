-- uses: prepare_responses, clean_bank_sessions, responses_in_sittings, section_scores, clean_sectioned_tests
WITH exported AS (
    SELECT 'bank' AS project, item_position, section_title, content_item_id, content_item_name,
           item_score, s.*
    FROM prepare_responses
    JOIN clean_bank_sessions s USING (activity_id)
    WHERE content_item_id <> -1
    UNION ALL BY NAME
    SELECT 'sections' AS project, item_position, section_title, content_item_id,
           item AS content_item_name, item_score, s.*,
           s.raw_correct / nullif(count(item) OVER (PARTITION BY s.activity_id), 0) AS p_total,
           s.raw_correct / nullif(s.num_attempted, 0) AS p_plus,
           x.num_attempted AS section_num_attempted, x.num_omitted AS section_num_omitted,
           x.num_scored AS section_num_scored, x.raw_correct AS section_raw_correct,
           x.perc_attempted AS section_perc_attempted, x.p_total AS section_p_total,
           x.p_plus AS section_p_plus
    FROM responses_in_sittings
    JOIN section_scores x USING (activity_id, section_title)
    JOIN clean_sectioned_tests s USING (activity_id)
    WHERE reason IS NULL
)
SELECT project, student_id, activity_id, item_position, nullif(section_title, '') AS section_title,
       content_item_id, nullif(content_item_name, '') AS content_item_name, item_score,
       session_order, num_attempted, raw_correct, p_total, p_plus, section_num_attempted,
       section_num_omitted, section_num_scored, section_raw_correct, section_perc_attempted,
       section_p_total, section_p_plus, overall_correct, overall_attempted, overall_p_total,
       overall_p_plus
FROM exported
