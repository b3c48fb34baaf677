-- The distinct responses that have a student and a sitting, with the item's name in lower case.
SELECT DISTINCT *, lower(content_item_name) AS item
FROM responses
WHERE student_id IS NOT NULL AND activity_id IS NOT NULL
