-- uses: first_exposures, prepare_content, key_versions
WITH items AS (
    SELECT content_item_name,
           string_agg(DISTINCT template_name, ',' ORDER BY template_name) AS forms,
           array_to_string(list_sort(list(DISTINCT item_section_position)), ',') AS display_positions,
           count(*) FILTER (seen) AS count_seen, count(*) FILTER (attempted) AS count_att,
           sum(coalesce(item_score, 0)) AS total_score,
           min(timestamp_created) AS first_date, max(timestamp_created) AS last_date
    FROM first_exposures
    GROUP BY content_item_name
)
SELECT content_item_name, forms, display_positions, interaction_tags, count_seen, count_att,
       total_score, total_score / nullif(count_att, 0) AS avg_score,
       avg_score / nullif(max_points, 0) AS p_value, c.correct_answer, max_points, count_choices,
       first_date, last_date
FROM items
JOIN prepare_content c USING (content_item_name)
JOIN key_versions USING (content_item_id, content_item_name)
WHERE is_current
