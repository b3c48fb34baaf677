-- uses: clean_responses
WITH scores AS (
    SELECT template_name AS form, activity_id, content_item_name AS item,
           coalesce(item_score, 0) AS score
    FROM clean_responses
    WHERE activity_id NOT IN (
        SELECT activity_id FROM activities
        WHERE activity_type IN ('qbank', 'adaptive-qbank', 'test.qbank')
    )
    QUALIFY NOT bool_or(repeat_omitted) OVER (PARTITION BY activity_id)
),
offered AS (SELECT DISTINCT form, item FROM scores),
pairs AS (
    SELECT a.form, b.form AS other, list(item) AS anchors
    FROM offered a
    JOIN offered b USING (item)
    WHERE a.form <> b.form
    GROUP BY ALL
),
sittings AS (
    SELECT activity_id, form, other, len(anchors) AS anchor_items, round(sum(score), 9) AS total,
           round(sum(if(list_contains(anchors, item), score, 0)), 9) AS anchor
    FROM scores
    JOIN pairs USING (form)
    GROUP BY ALL
),
moments AS (
    SELECT form, other, count(*) AS n, avg(total) AS mean, var_pop(total) AS spread,
           avg(anchor) AS anchor_mean, var_pop(anchor) AS anchor_spread,
           covar_pop(total, anchor) / nullif(anchor_spread, 0) AS g
    FROM sittings
    GROUP BY form, other
)
SELECT activity_id, s.other AS to_form, s.form AS from_form, anchor_items, t.n AS to_sittings,
       total AS raw_correct,
       t.mean + t.g * (f.anchor_mean - t.anchor_mean) + (total - f.mean) * sqrt(
           abs(t.spread + t.g * t.g * (f.anchor_spread - t.anchor_spread)) / nullif(f.spread, 0)
       ) AS equated_score
FROM sittings s
JOIN moments f USING (form, other)
JOIN moments t ON t.form = s.other AND t.other = s.form
