-- Of the digits outside ASCII, this statement knows only the full-width ones.
SELECT student_id, activity_id, item_position,
       CASE WHEN regexp_full_match(raw_response, '\p{Nd}+') THEN try_cast(
           translate(raw_response, '０１２３４５６７８９', '0123456789') AS BIGINT
       ) END AS response_number,
       CASE WHEN response_number IS NULL THEN raw_response END AS response_text
FROM responses
