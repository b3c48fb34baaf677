-- uses: first_exposures, distinct_responses
WITH places AS (
    FROM first_exposures
    QUALIFY row_number() OVER (
        PARTITION BY content_item_name ORDER BY template_name, item_section_position) = 1
),
items AS (
    SELECT content_item_name, row_number() OVER (
               ORDER BY template_name, item_section_position, content_item_name)::INT AS column_no
    FROM places
),
picked AS (
    SELECT e.*, r.scored_response
    FROM first_exposures e
    JOIN distinct_responses r
      ON (r.student_id, r.activity_id, r.item, r.content_item_id, r.item_position)
         IS NOT DISTINCT FROM
         (e.student_id, e.activity_id, e.content_item_name, e.content_item_id, e.item_position)
    SEMI JOIN activities a
      ON a.activity_id = r.activity_id AND a.history_db_id IS NOT DISTINCT FROM r.history_db_id
    QUALIFY row_number() OVER (
        PARTITION BY e.student_id, e.content_item_name
        ORDER BY e.timestamp_created NULLS LAST, e.activity_id, e.item_position NULLS LAST) = 1
),
cells AS (
    SELECT student_id, content_item_name, attempted,
           unnest(['scored_response', 'content_item_id', 'item_section_position']) AS matrix,
           unnest([scored_response, content_item_id, item_section_position]) AS value
    FROM picked
    WHERE seen
)
SELECT matrix, student_id, content_item_name, column_no, if(attempted, value::VARCHAR, '.') AS cell
FROM cells
JOIN items USING (content_item_name)
WHERE cell <> '-99'
