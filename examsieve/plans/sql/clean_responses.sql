-- uses: recoded_prepared_responses, sitting_verdicts, form_lengths
SELECT *, num_attempted / num_questions AS perc_attempted, raw_correct / num_questions AS p_total,
       raw_correct / num_attempted AS p_plus
FROM (
    SELECT student_id, activity_id, enrollment_id, template_id, template_name, timestamp_created,
           timestamp_completed, item_position, item_section_position, content_item_id,
           content_item_name, milliseconds_used, max_points, response, item_score, item_status,
           attempted, repeat_omitted, orig_response, orig_score, num_questions,
           count(*) FILTER (attempted) OVER sitting AS num_attempted,
           count(*) FILTER (NOT attempted) OVER sitting AS num_omitted,
           sum(coalesce(item_score, 0)) OVER sitting AS raw_correct
    FROM recoded_prepared_responses
    JOIN form_lengths USING (template_name)
    WHERE activity_id IN (SELECT activity_id FROM sitting_verdicts WHERE reason IS NULL)
    WINDOW sitting AS (PARTITION BY activity_id)
)
