-- uses: student_item_matrix
WITH scores AS (
    SELECT student_id, content_item_name AS item, try_cast(score_cell AS DOUBLE) AS score
    FROM student_item_matrix
    WHERE score_cell NOT IN ('.', '-99')
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS students,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN corr(a.score, b.score) END AS correlation
FROM scores a
JOIN scores b ON a.student_id = b.student_id AND a.item < b.item
GROUP BY a.item, b.item
HAVING count(*) >= 2
