-- uses: prepare_content
SELECT *, key_changed AND NOT is_current AS is_superseded
FROM (
    SELECT content_item_id, content_item_name, correct_answer, last_modified,
           row_number() OVER (PARTITION BY content_item_name
                              ORDER BY last_modified DESC NULLS LAST, content_item_id DESC
           ) = 1 AS is_current,
           count(DISTINCT coalesce('=' || correct_answer, 'none'))
               OVER (PARTITION BY content_item_name) > 1 AS key_changed
    FROM prepare_content
)
