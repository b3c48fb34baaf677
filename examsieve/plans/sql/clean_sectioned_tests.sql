-- uses: section_scores, merged_test_maps, responses_in_sittings
WITH limits AS (
    SELECT *, sum(min_items) OVER (PARTITION BY template_name) AS form_minimum
    FROM merged_test_maps
    WHERE section_title IS NOT NULL
),
sittings AS (
    SELECT activity_id, student_id, sum(s.num_attempted)::BIGINT AS num_attempted,
           sum(s.raw_correct) AS raw_correct,
           CASE WHEN form_minimum IS NOT NULL THEN
                    CASE WHEN bool_or(s.num_attempted < min_items)
                              OR sum(s.num_attempted) < form_minimum
                         THEN 'below_section_minimum' END
                WHEN bool_or(perc_attempted < response_threshold) THEN 'below_section_rate'
           END AS reason
    FROM section_scores s
    JOIN limits USING (template_name, section_title)
    GROUP BY activity_id, student_id, form_minimum
),
students AS (
    SELECT student_id, sum(coalesce(item_score, 0)) AS overall_correct,
           count(raw_response) AS overall_attempted,
           overall_correct / nullif(count(DISTINCT item), 0) AS overall_p_total,
           overall_correct / nullif(overall_attempted, 0) AS overall_p_plus
    FROM responses_in_sittings
    JOIN limits USING (template_name, section_title)
    GROUP BY student_id
)
SELECT * FROM sittings JOIN students USING (student_id)
