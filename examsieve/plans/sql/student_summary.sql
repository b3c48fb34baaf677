-- uses: first_exposures, form_lengths
SELECT *, total_correct / nullif(total_seen, 0) AS panel_p_total,
       total_correct / nullif(total_att, 0) AS panel_p_plus
FROM (
    SELECT student_id, count(DISTINCT template_name) AS forms_taken,
           string_agg(DISTINCT template_name, ',' ORDER BY template_name) AS forms,
           (SELECT sum(num_questions)::BIGINT FROM form_lengths) AS total_panel,
           coalesce(sum(max_points) FILTER (seen), 0) AS total_seen,
           coalesce(sum(max_points) FILTER (item_status = 'responded'), 0) AS total_att,
           coalesce(sum(item_score), 0) AS total_correct
    FROM first_exposures
    GROUP BY student_id
)
