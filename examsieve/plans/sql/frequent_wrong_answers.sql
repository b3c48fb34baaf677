-- uses: canonical_spellings
SELECT item AS content_item_name, sorted AS response, count(*) AS frequency,
       (sum(count(*)) OVER (PARTITION BY item))::BIGINT AS wrong_answers
FROM (SELECT DISTINCT *, lower(content_item_name) AS item FROM responses)
JOIN canonical_spellings ON spelling = raw_response
WHERE item_score = 0 AND item IS NOT NULL
GROUP BY item, sorted
QUALIFY 10 * frequency >= wrong_answers
