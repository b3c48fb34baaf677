WITH measures AS (
    SELECT ['item_position', 'item_section_position', 'milliseconds_used', 'is_scored',
            'scored_response', 'field_test', 'item_score', 'is_reviewed',
            'milliseconds_review_total', 'milliseconds_review_explanation'] AS names,
           [item_position, item_section_position, milliseconds_used, is_scored, scored_response,
            field_test, item_score, is_reviewed, milliseconds_review_total,
            milliseconds_review_explanation]::DOUBLE[] AS numbers
    FROM responses
),
pairs AS (
    SELECT column_a, a, unnest(names) AS column_b, unnest(numbers) AS b
    FROM (SELECT *, unnest(names) AS column_a, unnest(numbers) AS a FROM measures)
)
SELECT column_a, column_b, count(a + b) AS pair_rows,
       CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a)
            THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY column_a, column_b
