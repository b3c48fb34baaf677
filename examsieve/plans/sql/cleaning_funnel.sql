-- uses: prepare_responses, sitting_verdicts
WITH steps AS (
    SELECT unnest(range(17))::INT AS step, unnest([
        'start', 'deleted_student', 'duplicate_item', 'missing_enrollment', 'impossible_score',
        'negative_time', 'unmapped_form', 'too_many_questions', 'free_trial', 'online_companion',
        'repeat_purchase', 'tutor_mode', 'untimed', 'low_attempt_rate', 'retake',
        'missing_position', 'final'
    ]) AS rule
),
fates AS (
    SELECT r.*, step AS removed_at
    FROM prepare_responses r
    JOIN sitting_verdicts v USING (activity_id)
    JOIN steps ON rule = coalesce(reason, 'final')
),
remaining AS (
    SELECT step, rule, count(DISTINCT activity_id) AS a, count(DISTINCT student_id) AS s,
           count(DISTINCT content_item_name) AS i, count(activity_id) AS r
    FROM steps
    LEFT JOIN fates ON removed_at > least(step, 15)
    GROUP BY ALL
)
SELECT step,
       CASE WHEN step BETWEEN 1 AND 7 THEN 'Disqualifiers'
            WHEN step BETWEEN 8 AND 13 THEN 'Cleaning Rules'
            WHEN step BETWEEN 14 AND 15 THEN 'Extras' END AS stage,
       rule,
       if(step IN (0, 16), a, lag(a) OVER in_order - a) AS sittings,
       if(step IN (0, 16), s, lag(s) OVER in_order - s) AS students,
       if(step IN (0, 16), i, lag(i) OVER in_order - i) AS item_names,
       if(step IN (0, 16), r, lag(r) OVER in_order - r) AS response_rows
FROM remaining
WINDOW in_order AS (ORDER BY step)
