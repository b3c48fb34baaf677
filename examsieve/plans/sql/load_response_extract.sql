-- uses: parsed_lines
SELECT DISTINCT pull_id, f[1]::BIGINT AS student_id, f[2]::BIGINT AS activity_id,
       f[3] AS source_system, f[4] AS history_db_id, f[5]::INT AS item_position,
       f[6] AS section_title, f[7]::INT AS item_section_position, f[8]::BIGINT AS content_item_id,
       f[9] AS content_item_name, f[10] AS interaction_type, f[11]::BIGINT AS milliseconds_used,
       f[12]::INT AS is_scored, f[13]::INT AS scored_response, f[14] AS raw_response,
       f[15] AS item_status, f[16]::INT AS field_test, f[17]::DOUBLE AS item_score,
       f[18]::TIMESTAMP AS item_submitted_timestamp, f[19]::INT AS is_reviewed,
       f[20]::BIGINT AS milliseconds_review_total, f[21]::BIGINT AS milliseconds_review_explanation
FROM parsed_lines
WHERE file_name = 'response_data.tsv' AND verdict = 'complete'
