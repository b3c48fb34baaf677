-- uses: first_exposures, infer_keys, prepare_content
SELECT items.*, content_item_id, item_section_position, inferred_key, interaction_tags, count_choices
FROM (
    SELECT content_item_name, template_name, template_id, count(*) FILTER (attempted) AS count_att,
           count(*) FILTER (seen) AS count_seen, sum(coalesce(item_score, 0)) AS num_correct,
           min(timestamp_created) AS first_date, max(timestamp_created) AS last_date
    FROM first_exposures
    GROUP BY ALL
) items
JOIN infer_keys USING (content_item_name)
JOIN prepare_content USING (content_item_id, content_item_name)
