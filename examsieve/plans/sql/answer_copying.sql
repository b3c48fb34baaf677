-- uses: canonical_spellings
WITH errors AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS errors
    FROM (
        SELECT DISTINCT activity_id, a.student_id, template_name, timestamp_created,
               timestamp_completed, content_item_id, sorted AS answer
        FROM responses
        JOIN activities a USING (activity_id)
        JOIN canonical_spellings ON spelling = raw_response
        WHERE item_score = 0 AND content_item_id IS NOT NULL AND a.student_id IS NOT NULL
          AND template_name IS NOT NULL AND timestamp_completed >= timestamp_created
    )
),
partners AS (
    SELECT a.activity_id, b.activity_id AS partner_activity_id, count(*) AS shared,
           shared / (a.errors + b.errors - shared) AS similarity
    FROM errors a
    JOIN errors b USING (template_name, content_item_id, answer)
    WHERE a.student_id <> b.student_id AND a.timestamp_created <= b.timestamp_completed
      AND b.timestamp_created <= a.timestamp_completed
    GROUP BY a.activity_id, b.activity_id, a.errors, b.errors
    QUALIFY row_number() OVER (PARTITION BY a.activity_id ORDER BY shared DESC, b.activity_id) = 1
)
SELECT DISTINCT activity_id, student_id, errors, partner_activity_id,
       coalesce(shared, 0) AS shared_errors, similarity
FROM errors
LEFT JOIN partners USING (activity_id)
