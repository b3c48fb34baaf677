-- uses: prepare_content, key_versions
-- Students and forms are renamed per project, so that one cleaning run keeps the projects apart.
WITH members AS (
    SELECT DISTINCT a.*, program_short_name AS project,
           dense_rank() OVER (ORDER BY program_short_name, student_id) AS own_student,
           repeat('x', dense_rank() OVER (ORDER BY program_short_name)) || ':' || template_name
               AS own_form
    FROM activities a
    JOIN enrollments USING (enrollment_id)
    JOIN products USING (product_id)
    WHERE program_short_name IS NOT NULL
),
answers AS (
    SELECT r.* REPLACE (own_student AS student_id)
    FROM responses r
    JOIN members m ON m.student_id = r.student_id AND m.activity_id = r.activity_id
),
items AS (
    SELECT project, content_item_name,
           count(*) FILTER (item_status IS DISTINCT FROM 'not-reached') AS count_seen,
           count(*) FILTER (attempted) AS count_att, sum(coalesce(item_score, 0)) AS total_score
    FROM (
        WITH responses AS (FROM answers),
             activities AS (
                 SELECT * REPLACE (own_student AS student_id, own_form AS template_name) FROM members
             )
        FROM ({{clean_responses}})
    )
    JOIN members USING (activity_id)
    WHERE NOT repeat_omitted
    GROUP BY project, content_item_name
)
SELECT items.*, total_score / nullif(count_att, 0) / nullif(max_points, 0) AS p_value
FROM items
JOIN prepare_content USING (content_item_name)
JOIN key_versions USING (content_item_id, content_item_name)
WHERE is_current
