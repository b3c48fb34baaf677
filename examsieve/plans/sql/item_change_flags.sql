-- uses: prepare_content, key_versions
SELECT content_item_name, content_item_id, c.correct_answer, count_choices, interaction_tags,
       count(*) OVER item AS version_count, count(*) OVER item > 1 AS multi_version, key_changed,
       count(DISTINCT count_choices) OVER item > 1 AS choices_changed
FROM prepare_content c
JOIN key_versions USING (content_item_id, content_item_name)
WINDOW item AS (PARTITION BY content_item_name)
QUALIFY is_current
