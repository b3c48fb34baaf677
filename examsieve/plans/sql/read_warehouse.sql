SELECT DISTINCT item_id AS content_item_id, item_name AS content_item_name, correct_answer,
       max_score AS max_points
FROM item_catalogue
WHERE item_id IN (SELECT content_item_id FROM content_info)
  AND item_name IN (SELECT content_item_name FROM content_info)
