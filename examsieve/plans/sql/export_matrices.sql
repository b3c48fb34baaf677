-- uses: student_item_matrix, listed_items
WITH headings AS (
    SELECT content_item_name,
           row_number() OVER (ORDER BY ordinal NULLS LAST, content_item_name)::INT AS column_no
    FROM (
        SELECT content_item_name, ordinal FROM listed_items
        UNION
        SELECT content_item_name, NULL FROM student_item_matrix WHERE NOT EXISTS (FROM listed_items)
    )
),
cells AS (
    SELECT student_id, content_item_name, unnest(['score', 'response', 'milliseconds']) AS matrix,
           unnest([score_cell, response_cell, milliseconds_cell]) AS cell
    FROM headings
    LEFT JOIN student_item_matrix USING (content_item_name)
)
SELECT matrix, column_no, content_item_name,
       count(*) FILTER (cell NOT IN ('.', '-99')) AS value_cells,
       count(*) FILTER (cell = '.') AS omitted_cells,
       (SELECT count(DISTINCT student_id) FROM cells) - count(*) FILTER (cell <> '-99')
           AS not_seen_cells
FROM cells
JOIN headings USING (content_item_name)
GROUP BY matrix, column_no, content_item_name
