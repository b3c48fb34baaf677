-- uses: canonical_spellings
WITH points AS (
    SELECT item_id, lower(item_name) AS item, max(max_score) AS points
    FROM item_catalogue
    GROUP BY ALL
),
kept AS (
    SELECT c.*, item, points
    FROM content_info c
    JOIN points ON item_id = content_item_id AND item = lower(content_item_name)
),
items AS (
    SELECT item, string_agg(DISTINCT interaction_tag, ', ' ORDER BY interaction_tag) AS tags,
           bool_or(interaction_tag IN (
               'bowtie', 'cloze-drag-drop', 'cloze-dropdown', 'cloze-dropdown-rationale',
               'cloze-dropdown-table', 'drag-drop-rationale', 'hot-text', 'hot-text-table',
               'matrix-multiple-select', 'multi-select', 'multiple-response-grouping',
               'multiple-select', 'multiple-select-n', 'multiple-select-sata'
           )) AS is_order_insensitive
    FROM kept
    GROUP BY item
    HAVING NOT bool_or(interaction_tag IS NULL AND correct_answer IS NULL AND points IS NULL
                       AND coalesce(count_choices, 0) = 0)
),
versions AS (
    SELECT content_item_id, item, points, max(count_choices) AS count_choices,
           max(correct_answer) AS answer, max(last_modified) AS last_modified
    FROM kept
    GROUP BY ALL
)
SELECT content_item_id, item AS content_item_name, tags AS interaction_tags, count_choices,
       CASE WHEN is_order_insensitive THEN sorted
            WHEN tags IS NOT NULL THEN regexp_replace(answer, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            ELSE answer END AS correct_answer,
       points AS max_points, last_modified
FROM versions
JOIN items USING (item)
LEFT JOIN canonical_spellings ON spelling = answer
