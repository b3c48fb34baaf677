-- Every answer and key that occurs, with its sorted and its ordered canonical spelling.
WITH spellings AS (
    SELECT raw_response AS spelling FROM responses
    UNION
    SELECT correct_answer FROM content_info
),
parts AS (
    SELECT spelling, unnest(string_split(spelling, '|')) AS part,
           generate_subscripts(string_split(spelling, '|'), 1) AS part_no
    FROM spellings
),
choices AS (
    SELECT spelling, part_no, generate_subscripts(string_split(part, ','), 1) AS choice_no,
           regexp_replace(unnest(string_split(part, ',')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
    FROM parts
),
numbered AS (
    SELECT spelling, part_no, min(choice_no) AS first_no,
           CASE WHEN regexp_full_match(text, '[A-Za-z]')
                THEN (ascii(lower(text)) - 96)::VARCHAR ELSE text END AS choice
    FROM choices
    GROUP BY ALL
),
joined AS (
    SELECT spelling, part_no, string_agg(choice, ',' ORDER BY choice) AS sorted,
           string_agg(choice, ',' ORDER BY first_no) AS ordered
    FROM numbered
    GROUP BY ALL
)
SELECT spelling, string_agg(sorted, '|' ORDER BY part_no) AS sorted,
       string_agg(ordered, '|' ORDER BY part_no) AS ordered
FROM joined
GROUP BY spelling
