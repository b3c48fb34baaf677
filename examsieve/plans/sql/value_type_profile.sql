WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM responses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
judged AS (
    SELECT *,
           CASE WHEN value IS NULL THEN NULL
                WHEN column_name IN ('source_system', 'history_db_id', 'section_title',
                                     'content_item_name', 'interaction_type', 'raw_response',
                                     'item_status', 'item_submitted_timestamp')
                     THEN regexp_full_match(value, '\p{Nd}+')
                ELSE true END AS is_numeric
    FROM cells
)
SELECT column_name, count(*) - count(value) AS null_values,
       count(*) FILTER (is_numeric) AS numeric_values, count(*) FILTER (NOT is_numeric) AS text_values
FROM judged
GROUP BY column_name
