-- The items on the analysts' report list, once each.
SELECT lower(content_item_name) AS content_item_name, min(ordinal) AS ordinal,
       count(*) AS times_listed
FROM analyst_lists
WHERE list_name = 'report_order' AND content_item_name IS NOT NULL
GROUP BY 1
