WITH lefts AS (
    SELECT join_name, key, count(*) AS l
    FROM (
        SELECT unnest(['sitting', 'student', 'item']) AS join_name,
               unnest([activity_id, student_id, content_item_id]) AS key
        FROM responses
    )
    GROUP BY ALL
),
rights AS (
    SELECT 'sitting' AS join_name, activity_id AS key, count(*) AS r FROM activities GROUP BY ALL
    UNION ALL SELECT 'student', student_id, count(*) FROM activities GROUP BY ALL
    UNION ALL SELECT 'item', item_id, count(*) FROM item_events GROUP BY ALL
),
matched AS (
    SELECT coalesce(a.join_name, b.join_name) AS join_name, coalesce(a.key, b.key) AS key, l, r,
           unnest([true, false]) AS drop_null_keys
    FROM lefts a
    FULL JOIN rights b ON a.join_name = b.join_name AND a.key IS NOT DISTINCT FROM b.key
),
sizes AS (
    SELECT join_name, drop_null_keys, coalesce(sum(l * r), 0) AS pairs,
           coalesce(sum(l) FILTER (r IS NULL), 0) AS left_only,
           coalesce(sum(r) FILTER (l IS NULL), 0) AS right_only
    FROM matched
    WHERE key IS NOT NULL OR NOT drop_null_keys
    GROUP BY ALL
)
SELECT join_name, unnest(['inner', 'left', 'right', 'outer']) AS join_type, drop_null_keys,
       (pairs + unnest([0, left_only, right_only, left_only + right_only]))::BIGINT AS joined_rows
FROM sizes
