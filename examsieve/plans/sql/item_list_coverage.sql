-- uses: listed_items, prepare_content
SELECT *, content_item_name IN (SELECT content_item_name FROM prepare_content) AS matched
FROM listed_items
