-- uses: clean_responses, prepare_content
WITH used AS (
    SELECT content_item_name, p_plus, string_split(response, '|') AS parts,
           count(*) OVER (PARTITION BY content_item_name) AS attempts
    FROM clean_responses
    JOIN prepare_content USING (content_item_id, content_item_name)
    WHERE attempted AND count_choices > 0
),
picked AS (
    SELECT *, unnest(string_split(part, ',')) AS choice
    FROM (SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1)::INT AS part_no FROM used)
)
SELECT content_item_name, part_no, choice, count(*) AS picks, count(*) / attempts AS share,
       avg(p_plus) AS mean_p_plus
FROM picked
WHERE choice <> ''
GROUP BY content_item_name, part_no, choice, attempts
